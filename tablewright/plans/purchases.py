"""Shop purchase jobs: monthly trends, customer spend, product profiles and address lookup.

The ``purchases`` table repeats whole rows, mixes date formats and carries dirty
quantity text.  Jobs that count money first reduce it to one row per ``purchase_id``
(repeats are exact copies) and sum amounts as exact two-decimal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.parsing import (
    is_valid_int,
    money,
    normalized_code,
    purchase_date,
    quantity_class,
    strict_int,
)
from tablewright.operators.analytics import period_change
from tablewright.operators.cleaning import misfits
from tablewright.operators.joins import floor_join, overlap_join, range_join
from tablewright.operators.ordering import running_total
from tablewright.tables import read_table, run_folder, stored

# Products every "core" customer must have bought.
CORE_PRODUCTS = ["P001", "P002", "P003", "P004", "P005"]


def unique_purchases(df: DataFrame, *columns: str) -> DataFrame:
    """One row per purchase_id; repeats are exact copies, so a distinct on the needed
    columns is enough and lets each map task drop local repeats before the shuffle."""
    cols = ["purchase_id", *[c for c in columns if c != "purchase_id"]]
    return df.select(*cols).distinct()


def dated_amounts(purchases: DataFrame) -> DataFrame:
    """Unique purchases with a readable date and a non-NULL amount as ``decimal(18,2)``."""
    return (
        unique_purchases(purchases, "customer_id", "amount", "purchased_on")
        .select(
            "purchase_id",
            "customer_id",
            "amount",
            purchase_date("purchased_on").alias("purchase_date"),
        )
        .where(F.col("purchase_date").isNotNull() & F.col("amount").isNotNull())
        .withColumn("amount_dec", money("amount"))
    )


def monthly_totals(purchases: DataFrame) -> DataFrame:
    """Exact total per calendar month that has rows: ``year, month, total``."""
    return (
        dated_amounts(purchases)
        .groupBy(F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month"))
        .agg(F.sum("amount_dec").cast("decimal(18,2)").alias("total"))
    )


def rolling_monthly_average(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Monthly totals and the mean of each month with up to ``n - 1`` preceding month rows.

    Months without rows are skipped, not counted as zero.  The window runs after the
    monthly aggregate, so its single partition holds one row per month.
    """
    w = Window.orderBy("year", "month").rowsBetween(-(n - 1), 0)
    return monthly_totals(purchases).select(
        F.format_string("%04d-%02d", "year", "month").alias("month"),
        "total",
        (F.sum(F.col("total").cast("double")).over(w) / F.count(F.lit(1)).over(w)).alias("rolling_avg"),
    )


def monthly_period_change(purchases: DataFrame) -> DataFrame:
    """Monthly totals, the previous month row's total and ``(total - prev) * 100 / total``."""
    changes = period_change(monthly_totals(purchases), ["year", "month"])
    return changes.select(F.col("year").cast("int"), F.col("month").cast("int"), "total", "prev_total", "pct_change")


def customer_spend_totals(purchases: DataFrame) -> DataFrame:
    """Exact total spend per customer (refunds count, NULL amounts left out).

    Two shuffles on purpose: the dedup spreads by purchase_id, and the per-customer sum
    is combined map-side first, so a very active customer never lands in one task whole.
    """
    u = unique_purchases(purchases, "customer_id", "amount").where(F.col("amount").isNotNull())
    return u.groupBy("customer_id").agg(F.sum(money("amount")).cast("decimal(18,2)").alias("total_spent"))


def top_customers_by_spend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total spend, ties to the lower id."""
    top = customer_spend_totals(purchases).orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("spend_rank"), "customer_id", "total_spent")


def customers_buying_all(purchases: DataFrame, required: list[str] = CORE_PRODUCTS) -> DataFrame:
    """Relational division: customers with at least one row for every required code."""
    wanted = sorted(set(required))
    codes = purchases.select("customer_id", normalized_code("product_code").alias("code"))
    # One shuffle on customer_id: each map task sends one small set of codes per customer
    # (at most len(wanted) entries), so a very active customer costs nothing extra.
    return (
        codes.where(F.col("code").isin(wanted))
        .groupBy("customer_id")
        .agg(F.size(F.collect_set("code")).alias("n"))
        .where(F.col("n") == len(wanted))
        .select("customer_id")
    )


def quantity_quality_counters(purchases: DataFrame) -> DataFrame:
    """Rows seen, rows whose quantity does not parse, and the sum of valid quantities.

    One aggregate instead of accumulators, so retried tasks never count twice.
    """
    q = strict_int("qty_text")
    return purchases.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~is_valid_int("qty_text")).alias("bad_rows"),
        F.sum(q.cast("long")).alias("sum_valid"),
    )


def product_max_amount_and_qty(purchases: DataFrame) -> DataFrame:
    """Per normalised product: largest amount and largest valid quantity, taken separately."""
    return purchases.groupBy(normalized_code("product_code").alias("product_code")).agg(
        F.max("amount").alias("max_amount"),
        F.max(strict_int("qty_text")).alias("max_qty"),
    )


def customer_running_spend(purchases: DataFrame) -> DataFrame:
    """Each purchase with its customer's cumulative exact spend up to and including it."""
    rows = dated_amounts(purchases)
    out = running_total(rows, "amount_dec", by="customer_id",
                        order=[F.col("purchase_date"), F.col("purchase_id")], out="running_total")
    return out.select(
        "customer_id", "purchase_id", "purchase_date", "amount",
        F.col("running_total").cast("decimal(18,2)").alias("running_total"),
    )


def customer_first_last_purchase(purchases: DataFrame) -> DataFrame:
    """First and last purchase per customer by date, then purchase_id."""
    rows = unique_purchases(purchases, "customer_id", "product_code", "purchased_on").select(
        "customer_id", "purchase_id", "product_code", purchase_date("purchased_on").alias("d")
    ).where(F.col("d").isNotNull())
    order = F.struct("d", "purchase_id")
    first = F.min_by(F.struct("purchase_id", "product_code", "d"), order)
    last = F.max_by(F.struct("purchase_id", "product_code", "d"), order)
    return rows.groupBy("customer_id").agg(first.alias("f"), last.alias("l")).select(
        "customer_id",
        F.col("f.purchase_id").alias("first_purchase_id"),
        F.col("f.product_code").alias("first_product"),
        F.col("f.d").alias("first_date"),
        F.col("l.purchase_id").alias("last_purchase_id"),
        F.col("l.product_code").alias("last_product"),
        F.col("l.d").alias("last_date"),
    )


def purchase_ip_locations(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every address block holding each purchase's client address (left outer)."""
    pts = unique_purchases(purchases, "client_ip")
    out = range_join(pts, blocks.select("ip_start", "ip_end", "location"), "client_ip", "ip_start", "ip_end", how="left")
    return out.select("purchase_id", "client_ip", "ip_start", "ip_end", "location")


def purchase_ip_networks(purchases: DataFrame, networks: DataFrame) -> DataFrame:
    """Every network, wide or narrow, that holds each purchase's client address (left outer)."""
    nets = networks.select("network_id", "ip_start", "ip_end", "holder")
    out = range_join(unique_purchases(purchases, "client_ip"), nets, "client_ip", "ip_start", "ip_end", how="left")
    return out.select("purchase_id", "client_ip", "network_id", "ip_start", "ip_end", "holder")


def purchase_ip_floor_location(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each purchase address, the block with the greatest start not above it."""
    pts = unique_purchases(purchases, "client_ip").where(F.col("client_ip").isNotNull())
    out = floor_join(pts, blocks.select("ip_start", "location"), "client_ip", "ip_start")
    return out.select("purchase_id", "client_ip", "ip_start", "location")


def network_location_overlaps(networks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each address block that a network reaches and the addresses they share; networks without any stay."""
    pairs = overlap_join(networks.select("network_id", "ip_start", "ip_end"), blocks.select("ip_start", "ip_end", "location"),
                         ("ip_start", "ip_end"), ("ip_start", "ip_end"), "left")
    met = F.col("right").isNotNull()
    first = F.when(met, F.greatest("left.ip_start", "right.ip_start"))
    last = F.when(met, F.least("left.ip_end", "right.ip_end"))
    return pairs.select("left.network_id", F.col("right.ip_start").alias("block_start"), "right.location", first.alias("first_ip"),
                        last.alias("last_ip"), F.coalesce(last - first + 1, F.lit(0)).cast("long").alias("n_addresses"))


STORED_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\z"


def purchase_types() -> dict[str, Column]:
    """The typed form of each raw purchase column that has a rule; NULL where the stored value breaks it."""
    code = normalized_code("product_code")
    return {
        "product_code": F.when(code.rlike(r"^P[0-9]{3}\z"), code),
        "qty_text": strict_int("qty_text"),
        "purchased_on": F.when(F.col("purchased_on").rlike(STORED_DATE), purchase_date("purchased_on")),
        "client_ip": F.when(F.col("client_ip").between(0, 4294967295), F.col("client_ip")),
    }


def typed_purchases(purchases: DataFrame) -> DataFrame:
    """Raw purchases with typed fields and the names of stored columns that do not fit their type."""
    typed = purchase_types()
    return purchases.select(
        "purchase_id", "customer_id", typed["product_code"].alias("product_code"), typed["qty_text"].alias("qty"), "amount",
        typed["purchased_on"].alias("purchase_date"), typed["client_ip"].alias("client_ip"), misfits(typed).alias("bad_fields"),
    )


def customer_summaries(purchases: DataFrame, precision: int = 15) -> DataFrame:
    """One sketch of the distinct customers of each calendar month: ``month`` (its first day), ``customers``.

    A sketch takes at most ``2 ** precision`` bytes; at 15 its standard error is about 0.5%.
    """
    dated = purchases.select("customer_id", F.trunc(purchase_date("purchased_on"), "month").alias("month")).where("month is not null")
    return dated.groupBy("month").agg(F.hll_sketch_agg("customer_id", precision).alias("customers"))


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add the sketches of further purchases to those of the same months; loading rows twice changes nothing."""
    return old.unionByName(new).groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))


def customers_per_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers of each month and quarter, from the monthly sketches alone."""
    year = F.year("month").cast("string")
    periods = F.array(F.date_format("month", "yyyy-MM"), F.concat(year, F.lit("-Q"), F.quarter("month")))
    merged = summaries.select(F.explode(periods).alias("period"), "customers").groupBy("period").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("period", F.hll_sketch_estimate("customers").cast("double").alias("customers"))


def qty_text_classes(purchases: DataFrame) -> DataFrame:
    """Row counts per quantity class ('integer', 'decimal', 'blank', 'text' or NULL)."""
    return purchases.groupBy(quantity_class("qty_text").alias("class")).agg(F.count(F.lit(1)).alias("n_rows"))


def customer_products_concat(purchases: DataFrame) -> DataFrame:
    """Per customer, the distinct normalised products as sorted comma-separated text."""
    codes = purchases.select("customer_id", normalized_code("product_code").alias("code"))
    # collect_set is merged map-side and its size is bounded by the product catalogue.
    return codes.groupBy("customer_id").agg(F.sort_array(F.collect_set("code")).alias("_codes")).select(
        "customer_id", F.array_join("_codes", ",").alias("products"), F.size("_codes").cast("long").alias("n_products")
    )


# Jobs over a folder of tables -------------------------------------------------------------

def _purchases(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases", *cols)


def purchase_ip_networks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_ip_networks(_purchases(spark, data_dir), read_table(spark, data_dir, "ip_networks"))


def rolling_monthly_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_monthly_average(_purchases(spark, data_dir))


def monthly_period_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_period_change(_purchases(spark, data_dir))


def customer_spend_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_totals(_purchases(spark, data_dir))


def top_customers_by_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_spend(_purchases(spark, data_dir))


def customers_buying_all_core_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_buying_all(_purchases(spark, data_dir))


def quantity_quality_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantity_quality_counters(_purchases(spark, data_dir))


def product_max_amount_and_qty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_max_amount_and_qty(_purchases(spark, data_dir))


def customer_running_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_running_spend(_purchases(spark, data_dir))


def customer_first_last_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_first_last_purchase(_purchases(spark, data_dir))


def purchase_ip_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_ip_locations(_purchases(spark, data_dir), read_table(spark, data_dir, "ip_blocks"))


def purchase_ip_floor_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_ip_floor_location(_purchases(spark, data_dir), read_table(spark, data_dir, "ip_blocks"))


def qty_text_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return qty_text_classes(_purchases(spark, data_dir))


def customer_products_concat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_products_concat(_purchases(spark, data_dir))



def network_location_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_location_overlaps(read_table(spark, data_dir, "ip_networks"), read_table(spark, data_dir, "ip_blocks"))


def purchases_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes purchases that fit to a typed table and the others, as they are, to a quarantine; returns both, typed."""
    columns = ["purchase_id", "customer_id", "product_code", "qty_text", "amount", "purchased_on", "client_ip"]
    raw = unique_purchases(read_table(spark, data_dir, "purchases"), *columns)
    checked = stored(raw.withColumn("_fits", F.size(misfits(purchase_types())) == 0), "purchases-checked")
    table, quarantine = run_folder(spark, "purchases-typed"), run_folder(spark, "purchases-quarantine")
    typed_purchases(checked.where("_fits")).drop("bad_fields").write.parquet(table)
    checked.where("NOT _fits").drop("_fits").write.parquet(quarantine)
    good = spark.read.parquet(table).withColumn("bad_fields", F.array().cast("array<string>"))
    return good.unionByName(typed_purchases(spark.read.schema(raw.schema).parquet(quarantine)))


def customers_per_period_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores monthly summaries of the purchases of each month's first half, adds the others and reports."""
    rows = read_table(spark, data_dir, "purchases", "customer_id", "purchased_on")
    late = F.dayofmonth(purchase_date("purchased_on")) > 15
    summaries = stored(customer_summaries(rows.where(~late)), "customer-summaries")
    return customers_per_period(stored(merge_summaries(summaries, customer_summaries(rows.where(late))), "customer-summaries"))


# DuckDB statements of the same results, over views named after the tables. -------------

_UNIQUE_DATED = """
WITH u AS (SELECT DISTINCT purchase_id, customer_id, amount, purchased_on FROM purchases),
d AS (
  SELECT purchase_id, customer_id, amount,
         coalesce(try_strptime(purchased_on, '%Y-%m-%d'), try_strptime(purchased_on, '%d/%m/%Y'))::DATE AS pdate
  FROM u)
"""

ROLLING_MONTHLY_AVERAGE_SQL = _UNIQUE_DATED + """
, m AS (
  SELECT strftime(pdate, '%Y-%m') AS month, sum(amount::DECIMAL(18,2))::DECIMAL(18,2) AS total
  FROM d WHERE pdate IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT month, total,
       avg(total::DOUBLE) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM m
"""

MONTHLY_PERIOD_CHANGE_SQL = _UNIQUE_DATED + """
, m AS (
  SELECT year(pdate)::INT AS year, month(pdate)::INT AS month,
         sum(amount::DECIMAL(18,2))::DECIMAL(18,2) AS total
  FROM d WHERE pdate IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(total) OVER (ORDER BY year, month) AS prev_total FROM m)
SELECT year, month, total, prev_total,
       CASE WHEN prev_total IS NULL OR total = 0 THEN NULL
            ELSE (total - prev_total)::DOUBLE * 100 / total::DOUBLE END AS pct_change
FROM l
"""

CUSTOMER_SPEND_TOTALS_SQL = """
SELECT customer_id, sum(amount::DECIMAL(18,2))::DECIMAL(18,2) AS total_spent
FROM (SELECT DISTINCT purchase_id, customer_id, amount FROM purchases)
WHERE amount IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_spent DESC, customer_id))::INT AS spend_rank, customer_id, total_spent
FROM ({CUSTOMER_SPEND_TOTALS_SQL}) t
ORDER BY total_spent DESC, customer_id LIMIT 10
"""

CUSTOMERS_BUYING_ALL_CORE_PRODUCTS_SQL = """
SELECT customer_id FROM purchases
WHERE upper(trim(product_code)) IN ('P001', 'P002', 'P003', 'P004', 'P005')
GROUP BY customer_id HAVING count(DISTINCT upper(trim(product_code))) = 5
"""

_VALID_QTY = "CASE WHEN regexp_full_match(trim(qty_text), '[+-]?[0-9]+') THEN try_cast(trim(qty_text) AS INTEGER) END"

QUANTITY_QUALITY_COUNTERS_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE ({_VALID_QTY}) IS NULL) AS bad_rows,
       sum(({_VALID_QTY})::BIGINT)::BIGINT AS sum_valid
FROM purchases
"""

PRODUCT_MAX_AMOUNT_AND_QTY_SQL = f"""
SELECT upper(trim(product_code)) AS product_code, max(amount) AS max_amount, max({_VALID_QTY}) AS max_qty
FROM purchases GROUP BY 1
"""

CUSTOMER_RUNNING_SPEND_SQL = _UNIQUE_DATED + """
SELECT customer_id, purchase_id, pdate AS purchase_date, amount,
       (sum(amount::DECIMAL(18,2)) OVER (PARTITION BY customer_id ORDER BY pdate, purchase_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(18,2) AS running_total
FROM d WHERE pdate IS NOT NULL AND amount IS NOT NULL
"""

CUSTOMER_FIRST_LAST_PURCHASE_SQL = """
WITH u AS (SELECT DISTINCT purchase_id, customer_id, product_code, purchased_on FROM purchases),
d AS (SELECT purchase_id, customer_id, product_code,
        coalesce(try_strptime(purchased_on, '%Y-%m-%d'), try_strptime(purchased_on, '%d/%m/%Y'))::DATE AS pdate
      FROM u)
SELECT customer_id,
  arg_min(purchase_id, (pdate, purchase_id)) AS first_purchase_id,
  arg_min(product_code, (pdate, purchase_id)) AS first_product,
  min(pdate) AS first_date,
  arg_max(purchase_id, (pdate, purchase_id)) AS last_purchase_id,
  arg_max(product_code, (pdate, purchase_id)) AS last_product,
  max(pdate) AS last_date
FROM d WHERE pdate IS NOT NULL GROUP BY customer_id
"""

PURCHASE_IP_LOCATIONS_SQL = """
WITH u AS (SELECT DISTINCT purchase_id, client_ip FROM purchases)
SELECT u.purchase_id, u.client_ip, b.ip_start, b.ip_end, b.location
FROM u LEFT JOIN ip_blocks b ON b.ip_start <= u.client_ip AND u.client_ip <= b.ip_end
"""

PURCHASE_IP_NETWORKS_SQL = """
WITH u AS (SELECT DISTINCT purchase_id, client_ip FROM purchases)
SELECT u.purchase_id, u.client_ip, n.network_id, n.ip_start, n.ip_end, n.holder
FROM u LEFT JOIN ip_networks n ON n.ip_start <= u.client_ip AND u.client_ip <= n.ip_end
"""

PURCHASE_IP_FLOOR_LOCATION_SQL = """
WITH u AS (SELECT DISTINCT purchase_id, client_ip FROM purchases WHERE client_ip IS NOT NULL)
SELECT u.purchase_id, u.client_ip, b.ip_start, b.location
FROM u ASOF LEFT JOIN ip_blocks b ON u.client_ip >= b.ip_start
"""

QTY_TEXT_CLASSES_SQL = """
SELECT CASE WHEN qty_text IS NULL THEN NULL
            WHEN trim(qty_text) = '' THEN 'blank'
            WHEN regexp_full_match(trim(qty_text), '[+-]?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(trim(qty_text), '[0-9]+[.][0-9]+') THEN 'decimal'
            ELSE 'text' END AS class,
       count(*) AS n_rows
FROM purchases GROUP BY 1
"""

CUSTOMER_PRODUCTS_CONCAT_SQL = """
SELECT customer_id, string_agg(code, ',' ORDER BY code) AS products, count(*) AS n_products
FROM (SELECT DISTINCT customer_id, upper(trim(product_code)) AS code FROM purchases)
GROUP BY customer_id
"""

NETWORK_LOCATION_OVERLAPS_SQL = """
SELECT n.network_id, b.ip_start AS block_start, b.location, greatest(n.ip_start, b.ip_start) AS first_ip,
       least(n.ip_end, b.ip_end) AS last_ip, least(n.ip_end, b.ip_end) - greatest(n.ip_start, b.ip_start) + 1 AS n_addresses
FROM ip_networks n JOIN ip_blocks b ON greatest(n.ip_start, b.ip_start) <= least(n.ip_end, b.ip_end)
UNION ALL
SELECT network_id, NULL, NULL, NULL, NULL, 0 FROM ip_networks n
WHERE NOT EXISTS (SELECT 1 FROM ip_blocks b WHERE greatest(n.ip_start, b.ip_start) <= least(n.ip_end, b.ip_end))
"""

PURCHASES_TYPED_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM purchases),
t AS (
  SELECT *, CASE WHEN regexp_full_match(upper(trim(product_code, ' ')), 'P[0-9]{3}') THEN upper(trim(product_code, ' ')) END AS code,
         CASE WHEN regexp_full_match(trim(qty_text, ' '), '[+-]?[0-9]+') THEN try_cast(trim(qty_text, ' ') AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(purchased_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(purchased_on, '%Y-%m-%d')
              WHEN regexp_full_match(purchased_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(purchased_on, '%d/%m/%Y') END::DATE AS d,
         CASE WHEN client_ip BETWEEN 0 AND 4294967295 THEN client_ip END AS ip
  FROM u)
SELECT purchase_id, customer_id, code AS product_code, qty, amount, d AS purchase_date, ip AS client_ip,
       list_filter([CASE WHEN client_ip IS NOT NULL AND ip IS NULL THEN 'client_ip' END,
                    CASE WHEN product_code IS NOT NULL AND code IS NULL THEN 'product_code' END,
                    CASE WHEN purchased_on IS NOT NULL AND d IS NULL THEN 'purchased_on' END,
                    CASE WHEN qty_text IS NOT NULL AND qty IS NULL THEN 'qty_text' END], lambda x: x IS NOT NULL) AS bad_fields
FROM t
"""

#: The exact numbers that the estimates are near.
CUSTOMERS_PER_PERIOD_SQL = """
WITH d AS (SELECT customer_id, coalesce(try_strptime(purchased_on, '%Y-%m-%d'), try_strptime(purchased_on, '%d/%m/%Y')) AS d FROM purchases)
SELECT strftime(d, '%Y-%m') AS period, count(DISTINCT customer_id)::DOUBLE AS customers FROM d WHERE d IS NOT NULL GROUP BY 1
UNION ALL
SELECT year(d) || '-Q' || quarter(d), count(DISTINCT customer_id) FROM d WHERE d IS NOT NULL GROUP BY 1
"""
