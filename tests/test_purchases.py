import pytest

from tablewright.functions.parsing import quantity_class, strict_int
from tablewright.plans import purchases as p
from tests.oracle import assert_matches

CASES = [
    (p.rolling_monthly_average_job, p.ROLLING_MONTHLY_AVERAGE_SQL),
    (p.monthly_period_change_job, p.MONTHLY_PERIOD_CHANGE_SQL),
    (p.customer_spend_totals_job, p.CUSTOMER_SPEND_TOTALS_SQL),
    (p.top_customers_by_spend_job, p.TOP_CUSTOMERS_BY_SPEND_SQL),
    (p.customers_buying_all_core_products_job, p.CUSTOMERS_BUYING_ALL_CORE_PRODUCTS_SQL),
    (p.quantity_quality_counters_job, p.QUANTITY_QUALITY_COUNTERS_SQL),
    (p.product_max_amount_and_qty_job, p.PRODUCT_MAX_AMOUNT_AND_QTY_SQL),
    (p.customer_running_spend_job, p.CUSTOMER_RUNNING_SPEND_SQL),
    (p.customer_first_last_purchase_job, p.CUSTOMER_FIRST_LAST_PURCHASE_SQL),
    (p.purchase_ip_locations_job, p.PURCHASE_IP_LOCATIONS_SQL),
    (p.purchase_ip_networks_job, p.PURCHASE_IP_NETWORKS_SQL),
    (p.purchase_ip_floor_location_job, p.PURCHASE_IP_FLOOR_LOCATION_SQL),
    (p.qty_text_classes_job, p.QTY_TEXT_CLASSES_SQL),
    (p.customer_products_concat_job, p.CUSTOMER_PRODUCTS_CONCAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_strict_int_and_classes(spark):
    # Raw quantity texts as a shop export might hold them.
    rows = [(" 3 ",), ("2.0",), ("two",), ("",), (None,), ("+7",), ("-0",), ("99999999999",), ("1_0",)]
    df = spark.createDataFrame(rows, "q string")
    got = df.select(strict_int("q").alias("v"), quantity_class("q").alias("c")).collect()
    assert [r.v for r in got] == [3, None, None, None, None, 7, 0, None, None]
    assert [r.c for r in got] == ["integer", "decimal", "text", "blank", None, "integer", "integer", "integer", "text"]
