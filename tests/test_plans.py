"""Physical plan checks: pushdown, pruning, join strategies and no Python in native jobs."""

import inspect

import pytest

from tablewright.operators.cleaning import exclude_keep_nulls
from tablewright.plans import orders, purchases, ratings, staff, text
# Jobs that write before returning (their plan is a read of what they wrote), page in a loop or, as
# the fail-fast one does on these tables, raise.
WRITING = {"ratings_kfold_split_job", "ratings_holdout_per_user_job", "ratings_export_capped_files_job",
           "roster_csv_quarantine_job", "staff_not_null_validation_job", "word_count_raw_job",
           "rest_makes_ingest_job", "sessions_csv_exchange_job", "roster_csv_fail_fast_job",
           "customer_order_documents_job", "purchases_typed_job"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_tolerant_filter_reaches_the_scan(spark, sf001):
    df = exclude_keep_nulls(spark.read.parquet(sf001 + "/events.parquet"), "event_type", "error")
    plan = plan_text(df)
    assert "PushedFilters: [Or(IsNull(event_type)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(purchases.rolling_monthly_average_job(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "qty_text" not in scan and "client_ip" not in scan and "product_code" not in scan


def test_hot_title_join_does_not_shuffle_ratings(spark, sf001):
    plan = plan_text(ratings.ratings_with_titles_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_address_lookups_use_equi_joins(spark, sf001):
    for job in (purchases.purchase_ip_locations_job, purchases.purchase_ip_networks_job,
                purchases.purchase_ip_floor_location_job):
        plan = plan_text(job(spark, sf001))
        assert "NestedLoop" not in plan and "HashJoin" in plan


def test_top_paid_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(staff.top_paid_per_department_job(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_division_shuffles_once_on_the_customer(spark, sf001):
    plan = plan_text(purchases.customers_buying_all_core_products_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_rating_pairs_scan_ratings_once_per_side(spark, sf001):
    plan = plan_text(ratings.co_rated_pairs_job(spark, sf001))
    assert plan.count("FileScan") <= 2 and plan.count("Exchange hashpartitioning") <= 6
