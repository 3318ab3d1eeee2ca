"""Small-row tests of the remaining operators: unions, zipping, profiles, UDF registration, sources."""

from pyspark.sql import functions as F

from tablewright.operators import cleaning as C
from tablewright.operators import udfs as U
from tablewright.operators import windows as W


def test_union_aligned_reorders_and_drops_extras(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([("y", 2, True)], "s string, id long, extra boolean")
    out = C.union_aligned(a, b)
    assert out.columns == ["id", "s"] and sorted(out.collect()) == [(1, "x"), (2, "y")]


def test_sql_udf_registration(spark):
    U.register_sql_udf(spark, "tw_shout", U.null_safe(lambda s: s.upper() + "!", ""), "string")
    rows = spark.sql("SELECT tw_shout(x) AS y FROM VALUES ('hi'), (CAST(NULL AS STRING)) AS t(x)").collect()
    assert sorted(r.y for r in rows) == ["", "HI!"]
    assert spark.range(1).select(F.call_udf("tw_shout", F.lit("a")).alias("y")).first().y == "A!"


def test_lag_lead_and_first_value(spark):
    df = spark.createDataFrame([("u", 1, 10), ("u", 2, 20), ("u", 3, 30), ("v", 1, 5)], "g string, t long, x long")
    n = {(r.g, r.t): (r.lag_x, r.lead_x) for r in W.neighbours(df, "x", "g", ["t"]).collect()}
    assert n[("u", 1)] == (None, 20) and n[("u", 3)] == (20, None) and n[("v", 1)] == (None, None)
    fv = {r.first_value for r in W.first_value(df.where("g = 'u'"), "x", "g", ["t"]).collect()}
    assert fv == {10}


def test_cast_columns_strict_and_lenient(spark):
    import pytest

    df = spark.createDataFrame([("1", "x"), ("two", "y")], "n string, s string")
    lenient = C.cast_columns(df, {"n": "int"})
    assert [r.n for r in lenient.collect()] == [1, None] and lenient.columns == ["n", "s"]
    with pytest.raises(Exception):
        C.cast_columns(df, {"n": "int"}, strict=True).collect()


def test_stream_transforms_accept_batch_input(spark, odd):
    from tablewright.streaming import jobs

    quotes = spark.read.parquet(odd + "/quotes.parquet")
    by_sql = jobs.trend_rows_sql(spark, quotes)
    by_columns = jobs.trend_rows(quotes)
    assert sorted(by_sql.collect(), key=str) == sorted(by_columns.collect(), key=str)
    plain = jobs.high_windows(quotes, "10 days")
    marked = jobs.high_windows(quotes, "10 days", watermark="30 days")
    assert sorted(plain.collect(), key=str) == sorted(marked.collect(), key=str)
    # Every row falls in exactly one tumbling window.
    assert plain.groupBy("ticker", "window_start").count().where("count > 1").count() == 0


def test_merge_arrays_keeps_repeats_in_order(spark):
    from tablewright.operators.aggregates import merge_arrays

    df = spark.createDataFrame([(1, [2, 1]), (1, [3, 1]), (2, [5])], "k int, v array<int>")
    assert {r["k"]: r["merged"] for r in merge_arrays(df, ["k"], "v").collect()} == {1: [1, 1, 2, 3], 2: [5]}
