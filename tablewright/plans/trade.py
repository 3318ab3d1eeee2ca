"""Order-line, event and conversation jobs over the star-schema tables.

Big facts (``lineitem``, ``orders``, ``events``) are joined by shuffle on their keys;
dimensions (``customer``, ``supplier``, ``nation``) are broadcast when Spark finds them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.analytics import unordered_pair
from tablewright.operators.cleaning import case_when
from tablewright.operators.ordering import row_number_by
from tablewright.tables import read_table

# Grade bands for an average score: lower bound and label, best first.
GRADE_BANDS = [(70, "Distinction"), (60, "First Class"), (50, "Second Class"), (40, "Third Class")]
FAIL_GRADE = "Fail"


def buyer_seller_lines(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Each order line with its buyer and seller nation (lines without all matches drop)."""
    lo = lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice").join(
        orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey"
    )
    c = customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    s = supplier.select(F.col("s_suppkey").alias("l_suppkey"), "s_nationkey")
    return lo.join(c, "o_custkey").join(s, "l_suppkey")


def nation_trade_pairs(lines: DataFrame) -> DataFrame:
    """Line count and value per unordered pair of buyer and seller nations."""
    na, nb = unordered_pair(F.col("c_nationkey"), F.col("s_nationkey"))
    return lines.groupBy(na.alias("nation_a"), nb.alias("nation_b")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("l_extendedprice").alias("total_price")
    )


def nation_trade_counts(lines: DataFrame, nation: DataFrame) -> DataFrame:
    """Appearances of each nation as buyer or seller (one scan via unpivot), with its name."""
    roles = lines.select("c_nationkey", "s_nationkey").unpivot([], ["c_nationkey", "s_nationkey"], "role", "nation")
    counts = roles.groupBy(F.col("nation").alias("n_nationkey")).agg(F.count(F.lit(1)).alias("appearances"))
    names = nation.select("n_nationkey", "n_name")
    return counts.join(names, "n_nationkey").select("n_nationkey", "n_name", "appearances")


def decimal_multiply(a: str | Column, b: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """Exact product of two doubles rounded half-up to ``scale`` decimals first.

    Narrow operands keep the product's precision within 38 digits, so nothing rounds or
    overflows: two ``decimal(18,2)`` give ``decimal(37,4)``.
    """
    ca = (F.col(a) if isinstance(a, str) else a).cast(f"decimal({precision},{scale})")
    cb = (F.col(b) if isinstance(b, str) else b).cast(f"decimal({precision},{scale})")
    return (ca * cb).cast(f"decimal(38,{2 * scale})")


def lineitem_discount_exact(lineitem: DataFrame) -> DataFrame:
    return lineitem.select("l_orderkey", "l_linenumber",
                           decimal_multiply("l_extendedprice", "l_discount").alias("discount_amount"))


def grade(avg: Column) -> Column:
    """Fixed bands on an average; NULL averages fail."""
    return case_when([(avg >= lo, label) for lo, label in GRADE_BANDS], FAIL_GRADE)


def customer_grade_by_event_average(events: DataFrame, customer: DataFrame) -> DataFrame:
    """Mean event value per matched customer, graded into bands."""
    per_user = events.groupBy("user_id").agg(F.avg("value").alias("avg_value"))
    c = customer.select(F.col("c_custkey").alias("user_id"), "c_name")
    j = per_user.join(c, "user_id")
    return j.select(F.col("user_id").alias("c_custkey"), "c_name", "avg_value", grade(F.col("avg_value")).alias("grade"))


def customer_grade_by_segment(events: DataFrame, customer: DataFrame) -> DataFrame:
    """Mean event value per market segment over all events of its customers, graded into bands.

    Events are summed per customer before the join, so an active customer sends few rows.
    """
    per_user = events.groupBy("user_id").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    c = customer.select(F.col("c_custkey").alias("user_id"), "c_mktsegment")
    per_segment = per_user.join(c, "user_id").groupBy("c_mktsegment").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_value")
    )
    return per_segment.withColumn("grade", grade(F.col("avg_value")))


def user_session_span_average(events: DataFrame) -> DataFrame:
    """Per user: number of active days and mean span (seconds) from first to last event of a day."""
    days = events.where(F.col("ts").isNotNull()).groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("t0"), F.max("ts").alias("t1")
    )
    span = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1")) / 1_000_000.0
    return days.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"), F.avg(span).alias("avg_span_seconds"))


def swap_adjacent(df: DataFrame, by: str, order: list[Column], value: str) -> DataFrame:
    """Rows 2k-1 and 2k of each group swap ``value``; a last odd row keeps its own.

    Rows are numbered with the skew-safe row number, then each row meets its partner
    through an equi-join on ``(group, pair)``, which holds at most two rows per key.
    """
    numbered = row_number_by(df, by, order, out="_rn")
    paired = numbered.withColumn("_pair", F.floor((F.col("_rn") + 1) / 2))
    partner = paired.select(
        F.col(by).alias("_pby"), F.col("_pair").alias("_ppair"), F.col("_rn").alias("_prn"), F.col(value).alias("_pval")
    )
    j = paired.join(
        partner,
        F.col(by).eqNullSafe(F.col("_pby")) & (F.col("_pair") == F.col("_ppair")) & (F.col("_rn") != F.col("_prn")),
        "left",
    )
    swapped = F.when(F.col("_prn").isNotNull(), F.col("_pval")).otherwise(F.col(value))
    return j.select(*[swapped.alias(c) if c == value else F.col(c) for c in df.columns])


def conversation_turn_swap(conversations: DataFrame) -> DataFrame:
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    return swap_adjacent(conversations.select("conv_id", "turn", "role", "text"), "conv_id", order, "text")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_seller_lines(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "supplier"),
    )


def nation_trade_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nation_trade_pairs(_lines(spark, data_dir))


def nation_trade_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nation_trade_counts(_lines(spark, data_dir), read_table(spark, data_dir, "nation"))


def lineitem_discount_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineitem_discount_exact(read_table(spark, data_dir, "lineitem"))


def customer_grade_by_event_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_grade_by_event_average(read_table(spark, data_dir, "events"), read_table(spark, data_dir, "customer"))


def user_session_span_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_session_span_average(read_table(spark, data_dir, "events"))


def conversation_turn_swap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_turn_swap(read_table(spark, data_dir, "conversations"))


_LINES = """
WITH l AS (
  SELECT li.l_extendedprice, c.c_nationkey, s.s_nationkey
  FROM lineitem li JOIN orders o ON li.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey JOIN supplier s ON li.l_suppkey = s.s_suppkey)
"""

NATION_TRADE_PAIRS_SQL = _LINES + """
SELECT CASE WHEN s_nationkey IS NULL OR s_nationkey < c_nationkey THEN s_nationkey ELSE c_nationkey END AS nation_a,
       CASE WHEN s_nationkey IS NULL OR s_nationkey < c_nationkey THEN c_nationkey ELSE s_nationkey END AS nation_b,
       count(*) AS n_lines, sum(l_extendedprice) AS total_price
FROM l GROUP BY 1, 2
"""

NATION_TRADE_COUNTS_SQL = _LINES + """
, r AS (SELECT c_nationkey AS k FROM l UNION ALL SELECT s_nationkey FROM l)
SELECT n.n_nationkey, n.n_name, count(*) AS appearances FROM r JOIN nation n ON r.k = n.n_nationkey
GROUP BY n.n_nationkey, n.n_name
"""

CUSTOMER_GRADE_BY_EVENT_AVERAGE_SQL = """
SELECT c.c_custkey, c.c_name, avg(e.value) AS avg_value,
  CASE WHEN avg(e.value) >= 70 THEN 'Distinction' WHEN avg(e.value) >= 60 THEN 'First Class'
       WHEN avg(e.value) >= 50 THEN 'Second Class' WHEN avg(e.value) >= 40 THEN 'Third Class' ELSE 'Fail' END AS grade
FROM events e JOIN customer c ON e.user_id = c.c_custkey GROUP BY c.c_custkey, c.c_name
"""

CUSTOMER_GRADE_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment, avg(e.value) AS avg_value,
  CASE WHEN avg(e.value) >= 70 THEN 'Distinction' WHEN avg(e.value) >= 60 THEN 'First Class'
       WHEN avg(e.value) >= 50 THEN 'Second Class' WHEN avg(e.value) >= 40 THEN 'Third Class' ELSE 'Fail' END AS grade
FROM events e JOIN customer c ON e.user_id = c.c_custkey GROUP BY c.c_mktsegment
"""

USER_SESSION_SPAN_AVERAGE_SQL = """
SELECT user_id, count(*) AS days, avg(span) AS avg_span_seconds FROM (
  SELECT user_id, ts::DATE AS d, epoch_us(max(ts)) / 1e6 - epoch_us(min(ts)) / 1e6 AS span
  FROM events WHERE ts IS NOT NULL GROUP BY user_id, ts::DATE)
GROUP BY user_id
"""

CONVERSATION_TURN_SWAP_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY conv_id) AS cnt
  FROM conversations)
SELECT conv_id, turn, role,
  CASE WHEN rn % 2 = 1 AND rn < cnt THEN lead(text) OVER w
       WHEN rn % 2 = 0 THEN lag(text) OVER w ELSE text END AS text
FROM n WINDOW w AS (PARTITION BY conv_id ORDER BY rn)
"""

LINEITEM_DISCOUNT_EXACT_SQL = """
SELECT l_orderkey, l_linenumber,
       (l_extendedprice::DECIMAL(18,2) * l_discount::DECIMAL(18,2))::DECIMAL(38,4) AS discount_amount
FROM lineitem
"""


# Order and event reports built from the generic operators. ---------------------------------

ORDER_STATUSES = ["F", "O", "P"]


def order_rolling_monthly_average(orders: DataFrame, n: int = 3) -> DataFrame:
    """Monthly order value (exact cents) and its mean with up to ``n - 1`` preceding months."""
    from pyspark.sql import Window

    monthly = orders.where(F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull()).groupBy(
        F.date_format("o_orderdate", "yyyy-MM").alias("month")
    ).agg(F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total"))
    w = Window.orderBy("month").rowsBetween(-(n - 1), 0)
    return monthly.select("month", "total",
                          (F.sum(F.col("total").cast("double")).over(w) / F.count(F.lit(1)).over(w)).alias("rolling_avg"))


def order_priority_status_pivot(orders: DataFrame) -> DataFrame:
    """Order counts per priority, one column per order status (known values: no discovery job)."""
    from tablewright.operators.aggregates import pivot

    p = pivot(orders, ["o_orderpriority"], "o_orderstatus", F.count(F.lit(1)), ORDER_STATUSES)
    return p.select("o_orderpriority", *[F.coalesce(F.col(s), F.lit(0)).alias(f"status_{s}") for s in ORDER_STATUSES])


def event_type_runs(events: DataFrame) -> DataFrame:
    """Runs of consecutive events of one type per user, by time, event id, then type.

    Skew-safe: a user with a huge share of the events is numbered in range pieces.
    """
    from tablewright.operators.analytics import consecutive_runs

    e = events.select("user_id", "ts", "event_id", "event_type")
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first(), F.col("event_type").asc_nulls_first()]
    first_key = F.struct("ts", "event_id")
    runs = consecutive_runs(e, "user_id", order, "event_type", {
        "first_event": F.min_by("event_id", first_key), "last_event": F.max_by("event_id", first_key),
    })
    return runs.select("user_id", "event_type", "first_event", "last_event", F.col("n").alias("n_events"))


def lineitem_quantity_stats(lineitem: DataFrame) -> DataFrame:
    """Count, sum, max, mean and population standard deviation of line quantities."""
    from tablewright.operators.aggregates import global_stats

    return global_stats(lineitem, "l_quantity")


def user_first_last_event(events: DataFrame) -> DataFrame:
    """Each user's first and last event type by time, event id breaking ties."""
    from tablewright.operators.aggregates import first_last_by

    return first_last_by(events.where(F.col("ts").isNotNull()), ["user_id"], "event_type", ["ts", "event_id"]).select(
        "user_id", F.col("first").alias("first_type"), F.col("last").alias("last_type")
    )


def order_rolling_monthly_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rolling_monthly_average(read_table(spark, data_dir, "orders"))


def order_priority_status_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_priority_status_pivot(read_table(spark, data_dir, "orders"))


def customer_grade_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_grade_by_segment(read_table(spark, data_dir, "events"), read_table(spark, data_dir, "customer"))


def event_type_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_type_runs(read_table(spark, data_dir, "events"))


def lineitem_quantity_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineitem_quantity_stats(read_table(spark, data_dir, "lineitem"))


def user_first_last_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_first_last_event(read_table(spark, data_dir, "events"))


ORDER_ROLLING_MONTHLY_AVERAGE_SQL = """
WITH m AS (
  SELECT strftime(o_orderdate, '%Y-%m') AS month, sum(o_totalprice::DECIMAL(18,2))::DECIMAL(18,2) AS total
  FROM orders WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1)
SELECT month, total, avg(total::DOUBLE) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM m
"""

ORDER_PRIORITY_STATUS_PIVOT_SQL = """
SELECT o_orderpriority, count(*) FILTER (WHERE o_orderstatus = 'F') AS status_F,
       count(*) FILTER (WHERE o_orderstatus = 'O') AS status_O, count(*) FILTER (WHERE o_orderstatus = 'P') AS status_P
FROM orders GROUP BY o_orderpriority
"""

EVENT_TYPE_RUNS_SQL = """
WITH s AS (
  SELECT user_id, ts, event_id, event_type,
         CASE WHEN row_number() OVER w = 1 OR lag(event_type) OVER w IS DISTINCT FROM event_type THEN 1 ELSE 0 END AS st
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST)),
r AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST
                               ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT user_id, any_value(event_type) AS event_type, arg_min(event_id, (ts IS NOT NULL, ts, event_id)) AS first_event,
       arg_max(event_id, (ts IS NOT NULL, ts, event_id)) AS last_event, count(*) AS n_events
FROM r GROUP BY user_id, run
"""

LINEITEM_QUANTITY_STATS_SQL = """
SELECT count(l_quantity) AS n, sum(l_quantity) AS total, max(l_quantity) AS max, avg(l_quantity) AS mean,
       stddev_pop(l_quantity) AS stddev_pop
FROM lineitem WHERE l_quantity IS NOT NULL
"""

USER_FIRST_LAST_EVENT_SQL = """
SELECT user_id, arg_min_null(event_type, (ts, event_id)) AS first_type,
       arg_max_null(event_type, (ts, event_id)) AS last_type
FROM events WHERE ts IS NOT NULL GROUP BY user_id
"""


def lineitem_flag_status_summary(lineitem: DataFrame) -> DataFrame:
    """Quantity, price and discounted-price totals, means and line counts per return flag and status."""
    from tablewright.operators.aggregates import group_aggregate

    disc = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    return group_aggregate(lineitem, ["l_returnflag", "l_linestatus"], {
        "sum_qty": F.sum("l_quantity"), "sum_base_price": F.sum("l_extendedprice"), "sum_disc_price": F.sum(disc),
        "avg_qty": F.avg("l_quantity"), "avg_disc": F.avg("l_discount"), "n_lines": F.count(F.lit(1)),
    })


def order_line_quantities(lineitem: DataFrame) -> DataFrame:
    """Per order: line quantities in line-number order and their total, in one pass."""
    from tablewright.operators.aggregates import fold_aggregate

    out = fold_aggregate(lineitem, ["l_orderkey"], "l_quantity", ["l_linenumber"])
    return out.select("l_orderkey", F.col("values").alias("quantities"), F.col("total").alias("total_qty"),
                      F.col("n").alias("n_lines"))


def nations_per_region(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each region with its nations' names joined by ',' in name order."""
    from tablewright.operators.aggregates import group_concat

    named = nation.join(region.select(F.col("r_regionkey").alias("n_regionkey"), "r_name"), "n_regionkey")
    out = group_concat(named, ["r_name"], "n_name", ",", out="nations")
    counts = named.groupBy("r_name").agg(F.count(F.lit(1)).alias("n_nations"))
    return out.join(counts, "r_name")


def frequent_event_types(events: DataFrame, support: float = 0.15) -> DataFrame:
    """Event types holding at least ``support`` of all events, with exact counts."""
    from tablewright.operators.aggregates import frequent_keys

    return frequent_keys(events, ["event_type"], support, exact=True)


def brand_name_words(part: DataFrame) -> DataFrame:
    """How often each word stands in the part names of each brand."""
    words = part.select("p_brand", F.explode(F.split("p_name", " ", -1)).alias("word"))
    return words.groupBy("p_brand", "word").agg(F.count("*").alias("n_words"))


def lineitem_flag_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineitem_flag_status_summary(read_table(spark, data_dir, "lineitem"))


def order_line_quantities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_line_quantities(read_table(spark, data_dir, "lineitem"))


def nations_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nations_per_region(read_table(spark, data_dir, "nation"), read_table(spark, data_dir, "region"))


def frequent_event_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_event_types(read_table(spark, data_dir, "events"))


def brand_name_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_name_words(read_table(spark, data_dir, "part"))


LINEITEM_FLAG_STATUS_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price, avg(l_quantity) AS avg_qty,
       avg(l_discount) AS avg_disc, count(*) AS n_lines
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""

ORDER_LINE_QUANTITIES_SQL = """
SELECT l_orderkey, list(l_quantity ORDER BY l_linenumber NULLS FIRST, l_quantity) AS quantities, sum(l_quantity) AS total_qty,
       count(*) AS n_lines
FROM lineitem WHERE l_quantity IS NOT NULL GROUP BY l_orderkey
"""

NATIONS_PER_REGION_SQL = """
SELECT r.r_name, string_agg(n.n_name, ',' ORDER BY n.n_name) AS nations, count(*) AS n_nations
FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey GROUP BY r.r_name
"""

FREQUENT_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS n_rows, count(*) / (SELECT count(*) FROM events) AS share
FROM events GROUP BY event_type HAVING count(*) * 20 >= 3 * (SELECT count(*) FROM events)
"""

BRAND_NAME_WORDS_SQL = """
SELECT p_brand, word, count(*) AS n_words
FROM (SELECT p_brand, unnest(string_split(p_name, ' ')) AS word FROM part) GROUP BY p_brand, word
"""
