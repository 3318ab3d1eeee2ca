"""Order jobs: stored order tables and their reconciliation, sales report levels, price quantiles, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.parsing import money
from tablewright.operators.ordering import pieces_for
from tablewright.operators.selection import group_quantiles
from tablewright.sources.files import bucketed_table, sized_text_files
from tablewright.tables import read_table, run_folder

#: Timestamps keep their microseconds in documents.
DOCUMENT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def orders_reconciled(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total against the sum of its lines, for keys found on either side.

    Amounts are exact: prices, discounts and taxes are rounded to two decimals first, only the sum again.
    If both tables are bucketed by order key into equally many buckets, nothing is shuffled.
    """
    one = F.lit(1).cast("decimal(1,0)")
    amount = money("l_extendedprice") * (one - money("l_discount", 9)) * (one + money("l_tax", 9))
    sums = lines.groupBy(F.col("l_orderkey").alias("order_key")).agg(F.count(F.lit(1)).alias("n_lines"), F.sum(amount).alias("_sum"))
    totals = orders.select(F.col("o_orderkey").alias("order_key"), F.lit(True).alias("_order"), money("o_totalprice").alias("order_total"))
    zero = F.lit(0).cast("decimal(18,2)")
    lines_total = F.coalesce(F.round("_sum", 2).cast("decimal(18,2)"), zero)
    return totals.join(sums, "order_key", "full").select(
        "order_key", F.coalesce("_order", F.lit(False)).alias("in_orders"), F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        "order_total", lines_total.alias("lines_total"), (F.col("order_total") - lines_total).cast("decimal(18,2)").alias("difference"),
    )


def sales_subtotals(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines and prices by region, nation and line status, with every subtotal and the grand total.

    Lines are summed at the finest level first, so the six levels are built from a few rows each.
    The flags ``all_*`` tell a subtotal from the group of lines without a name or status.
    """
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    placed = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    )
    levels = ["r_name", "n_name", "l_linestatus"]
    finest = placed.groupBy(*levels).agg(F.count(F.lit(1)).alias("_n"), F.sum("l_extendedprice").alias("_price"))
    sets = [[*place, *status] for place in ([], levels[:1], levels[:2]) for status in ([], levels[2:])]
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in zip(levels, ("all_regions", "all_nations", "all_statuses"))]
    report = finest.groupingSets(sets, *levels).agg(*flags, F.sum("_n").alias("n_lines"), F.sum("_price").alias("total_price"))
    return report.where(F.col("n_lines").isNotNull())


def line_price_quantiles(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Exact quartiles and 99th percentile of line prices for each part type."""
    typed = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")
    return group_quantiles(typed, "p_type", "l_extendedprice", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}, "n_lines")


def document_tasks(orders: DataFrame, lines: DataFrame) -> int:
    """Tasks for nested orders: their number follows that of the rows, so a task sorts equally many in any table."""
    return pieces_for(lines, orders.count() + lines.count())


def order_documents(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One nested row per customer: its orders by key, each with its sorted lines; both may be empty lists."""
    tasks = document_tasks(orders, lines)
    line = F.struct("l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
    per_order = lines.repartition(tasks, "l_orderkey").groupBy("l_orderkey").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    joined = orders.where(F.col("o_custkey").isNotNull()).join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    some_lines = F.coalesce("lines", F.array().cast(per_order.schema["lines"].dataType)).alias("lines")
    order = F.struct("o_orderkey", "o_orderdate", "o_orderstatus", "o_totalprice", some_lines)
    per_customer = joined.repartition(tasks, "o_custkey").groupBy("o_custkey").agg(F.sort_array(F.collect_list(order)).alias("orders"))
    listed = F.coalesce("orders", F.array().cast(per_customer.schema["orders"].dataType)).alias("orders")
    return customers.join(per_customer, F.col("c_custkey") == F.col("o_custkey"), "left").select("c_custkey", "c_name", listed)


# Jobs over a folder of tables --------------------------------------------------------------


def orders_reconciled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores both tables in buckets by order key and compares the stored tables."""
    orders = read_table(spark, data_dir, "orders", "o_orderkey", "o_totalprice")
    lines = read_table(spark, data_dir, "lineitem", "l_orderkey", "l_extendedprice", "l_discount", "l_tax")
    return orders_reconciled(bucketed_table(orders, "o_orderkey", "orders"), bucketed_table(lines, "l_orderkey", "lines"))


def sales_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_subtotals(
        read_table(spark, data_dir, "lineitem", "l_orderkey", "l_linestatus", "l_extendedprice"),
        read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey"),
        read_table(spark, data_dir, "customer", "c_custkey", "c_nationkey"),
        read_table(spark, data_dir, "nation", "n_nationkey", "n_name", "n_regionkey"),
        read_table(spark, data_dir, "region", "r_regionkey", "r_name"),
    )


def line_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_price_quantiles(
        read_table(spark, data_dir, "lineitem", "l_partkey", "l_extendedprice"), read_table(spark, data_dir, "part", "p_partkey", "p_type")
    )


def customer_order_documents_job(spark: SparkSession, data_dir: str, max_bytes: int = 3_000_000) -> DataFrame:
    """Writes the documents as JSON lines in files of limited size and reads them back."""
    orders = read_table(spark, data_dir, "orders", "o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus", "o_totalprice")
    lines = read_table(spark, data_dir, "lineitem", "l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
    documents = order_documents(read_table(spark, data_dir, "customer", "c_custkey", "c_name"), orders, lines)
    out = run_folder(spark, "order-documents")
    texts = documents.select(F.to_json(F.struct("*"), DOCUMENT_OPTIONS).alias("value"))
    sized_text_files(texts, out, max_bytes, document_tasks(orders, lines))
    loaded = spark.read.schema(documents.schema).options(**DOCUMENT_OPTIONS, mode="FAILFAST").json(out)
    return loaded.select(*documents.columns)


# DuckDB statements of the same results ------------------------------------------------------

ORDERS_RECONCILED_SQL = """
WITH l AS (
  SELECT l_orderkey AS k, count(*) AS n,
         sum(l_extendedprice::DECIMAL(15,2) * (1 - l_discount::DECIMAL(5,2))::DECIMAL(6,2) * (1 + l_tax::DECIMAL(5,2))::DECIMAL(6,2)) AS s
  FROM lineitem GROUP BY 1),
o AS (SELECT o_orderkey AS k, o_totalprice::DECIMAL(18,2) AS t FROM orders)
SELECT coalesce(o.k, l.k) AS order_key, o.k IS NOT NULL AS in_orders, coalesce(n, 0)::BIGINT AS n_lines, t AS order_total,
       coalesce(round(s, 2), 0)::DECIMAL(18,2) AS lines_total, (t - coalesce(round(s, 2), 0))::DECIMAL(18,2) AS difference
FROM o FULL JOIN l ON o.k = l.k
"""

SALES_SUBTOTALS_SQL = """
WITH p AS (SELECT n_nationkey, n_name, r_name FROM nation JOIN region ON n_regionkey = r_regionkey),
s AS (SELECT r_name, n_name, l_linestatus, l_extendedprice FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
      LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN p ON c_nationkey = n_nationkey)
SELECT r_name, n_name, l_linestatus, grouping(r_name) = 1 AS all_regions, grouping(n_name) = 1 AS all_nations,
       grouping(l_linestatus) = 1 AS all_statuses, count(*) AS n_lines, sum(l_extendedprice) AS total_price
FROM s GROUP BY GROUPING SETS ((), (l_linestatus), (r_name), (r_name, l_linestatus), (r_name, n_name), (r_name, n_name, l_linestatus))
HAVING count(*) > 0
"""

LINE_PRICE_QUANTILES_SQL = """
WITH v AS (SELECT p_type, l_extendedprice AS v FROM lineitem LEFT JOIN part ON l_partkey = p_partkey WHERE l_extendedprice IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY p_type ORDER BY v) AS i, count(*) OVER (PARTITION BY p_type) AS n FROM v)
SELECT p_type, n AS n_lines, min(v) FILTER (4 * i >= n) AS p25, min(v) FILTER (2 * i >= n) AS p50,
       min(v) FILTER (4 * i >= 3 * n) AS p75, min(v) FILTER (100 * i >= 99 * n) AS p99
FROM r GROUP BY p_type, n
"""

CUSTOMER_ORDER_DOCUMENTS_SQL = """
WITH l AS (SELECT l_orderkey, list((l_linenumber, l_partkey, l_quantity, l_extendedprice)
                  ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS lines
           FROM lineitem GROUP BY 1),
o AS (SELECT o_custkey, list((o_orderkey, o_orderdate, o_orderstatus, o_totalprice, coalesce(lines, [])) ORDER BY o_orderkey) AS orders
      FROM orders LEFT JOIN l ON o_orderkey = l_orderkey GROUP BY 1)
SELECT c_custkey, c_name, coalesce(orders, []) AS orders FROM customer LEFT JOIN o ON c_custkey = o_custkey
"""
