"""Unit tests of the generic operators on small rows built here (NULLs, ties, repeats included)."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import aggregates as A
from tablewright.operators import cleaning as C
from tablewright.operators import joins as J
from tablewright.operators import nested as N
from tablewright.operators import windows as W


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b):
    return sorted(a.collect(), key=_key) == sorted(b.collect(), key=_key)


def test_range_join_equals_nested_loop(spark):
    pts = spark.createDataFrame([(i, x) for i, x in enumerate([5, 10, 11, 99, 150, None, 400, 1000, 1023])],
                                "id long, x long")
    # Overlapping, single-address and very wide ranges.
    rng = spark.createDataFrame([(0, 10, "a"), (10, 20, "b"), (11, 11, "c"), (100, 200, "d"), (0, 5000, "wide"),
                                 (300, 299, "empty")], "lo long, hi long, loc string")
    got = J.range_join(pts, rng, "x", "lo", "hi", how="left")
    want = pts.join(rng, (rng.lo <= pts.x) & (pts.x <= rng.hi), "left")
    assert same_rows(got, want)
    got_inner = J.range_join(pts, rng, "x", "lo", "hi", how="inner")
    assert same_rows(got_inner, pts.join(rng, (rng.lo <= pts.x) & (pts.x <= rng.hi), "inner"))
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()


def test_floor_join_matches_brute_force(spark):
    pts = spark.createDataFrame([(i, x) for i, x in enumerate([1, 5, 6, 50, 99, 100, 10**12, None])], "id long, x long")
    starts = spark.createDataFrame([(5, "a"), (6, "b"), (40, "c"), (100, "d")], "s long, label string")
    got = {(r.id): (r.s, r.label) for r in J.floor_join(pts, starts, "x", "s").collect()}
    srt = sorted([(5, "a"), (6, "b"), (40, "c"), (100, "d")])
    for r in pts.collect():
        best = [t for t in srt if r.x is not None and t[0] <= r.x]
        assert got[r.id] == (best[-1] if best else (None, None))


def test_salted_and_hot_key_joins_equal_plain(spark):
    left = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3)], "k long, v long")
    right = spark.createDataFrame([(1, "one"), (2, "two"), (2, "two-b"), (4, "four")], "k long, name string")
    plain = left.join(right, "k")
    assert same_rows(J.salted_join(left, right, "k", 5), plain)
    assert same_rows(J.hot_key_join(left, right, "k", min_share=0.5), plain)
    assert same_rows(J.salted_join(left, right, "k", 3, how="left"), left.join(right, "k", "left"))
    assert same_rows(J.null_key_join(left, right, "k"), left.join(right, "k", "left"))
    with pytest.raises(ValueError):
        J.salted_join(left, right, "k", 3, how="right")


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", None, "x"), ("a", 2, None)],
                               "k string, v long, s string")
    fold = {r.k: (r["values"], r.total) for r in A.fold_aggregate(df, ["k"], "v", ["v"]).collect()}
    assert fold["a"] == ([1, 2, 2], 5) and "b" not in fold
    cc = {r.k: (r.total, r.xs) for r in A.conditional_counts(df, ["k"], {"xs": F.col("s") == "x"}).collect()}
    assert cc == {"a": (3, 1), "b": (1, 1)}
    gc = {r.k: r.joined for r in A.group_concat(df, ["k"], "s", ",").collect()}
    assert gc["a"] == "x,y"
    fl = {r.k: (r.first, r.last) for r in A.first_last_by(df.where("v IS NOT NULL"), ["k"], "s", ["v", "s"]).collect()}
    assert fl["a"] == ("x", "y")
    piv = A.pivot(df, ["k"], "s", F.sum("v"), values=["x", "y"])
    back = A.unpivot(piv, ["k"], ["x", "y"], "s", "v", drop_nulls=True)
    assert sorted(back.collect(), key=_key) == sorted([("a", "x", 1), ("a", "y", 2)], key=_key)
    qc = A.quality_counters(spark.createDataFrame([(" 3 ",), ("x",), (None,), ("4",)], "q string"), "q").first()
    assert (qc.total_rows, qc.bad_rows, qc.sum_valid) == (4, 2, 7)


def test_frequent_keys_exact(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 2)] * 30 + [("c", i) for i in range(20)], "t string, u long")
    got = {(r.t, r.u): r.n_rows for r in A.frequent_keys(df, ["t", "u"], 0.25).collect()}
    assert got == {("a", 1): 50, ("b", 2): 30}


def test_window_frames(spark):
    df = spark.createDataFrame([(1, "2024-01-01", 5), (1, "2024-01-01", 10), (1, "2024-01-02", 15)], "g long, d string, v long")
    rng = {r.v: r.running_total for r in W.running_total(df, "v", "g", ["d"], frame="range").collect()}
    assert rng == {5: 15, 10: 15, 15: 30}
    tot = {r.partition_total for r in W.partition_total(df, F.sum("v"), "g").collect()}
    assert tot == {30}
    mv = {r.v: r.moving for r in W.moving_aggregate(df, F.avg("v"), 2, "g", ["d", "v"]).collect()}
    assert mv == {5: 5.0, 10: 7.5, 15: 12.5}


def test_cleaning_rules(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x", None)], "id long, s string, t string")
    assert [r.v for r in df.select(C.first_non_blank("s", "t").alias("v")).orderBy("id").collect()] == ["a", "b", "x"]
    kept = C.exclude_keep_nulls(df, "s", "x")
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    valid, bad = C.enforce_not_null(df, ["s", "t"], ["id"])
    assert valid.count() + bad.select("id").distinct().count() == df.count()
    u = C.union_missing_columns([df.select("id", "s"), df.select("id", "t")])
    assert u.where("t = 'NA'").count() == 3 and u.count() == 6
    cw = df.select(C.case_when([(F.col("id") > 2, "big"), (F.col("id") > 1, "mid")], "small").alias("c"))
    assert sorted(r.c for r in cw.collect()) == ["big", "mid", "small"]


def test_nested_functions(spark):
    # Made-up people with nested fields.
    df = spark.createDataFrame(
        [(("Ann", "B", "Cole"), ["gym", "chess"], {"a": "1"}, '{"k": 3, "m": [1,2]}', "2024-03-05"),
         (("Bo", None, "Dee"), [], {"b": "2"}, "bad", "05.03.2024")],
        "name struct<first:string,middle:string,last:string>, hobbies array<string>, props map<string,string>, "
        "js string, d string",
    )
    flat = N.flatten_struct(df, "name")
    assert set(["first", "middle", "last"]) <= set(flat.columns)
    rows = df.select(
        N.array_at("hobbies", 5).alias("h5"), N.map_lookup("props", "a").alias("pa"),
        N.json_path("js", "$.m[1]").alias("m1"), N.parse_date_any("d").alias("pd"),
        N.composite_key([F.lit(7)], N.parse_date_any("d")).alias("ck"),
    ).collect()
    assert rows[0].h5 is None and rows[0].pa == "1" and rows[1].pa is None
    assert rows[0].m1 == "2" and rows[1].m1 is None
    assert rows[0].pd == rows[1].pd == dt.date(2024, 3, 5)
    assert rows[0].ck == "7:2024:65"
    assert N.explode_array(df, "hobbies").count() == 2


def test_udfs_null_safe_and_partitions(spark):
    from tablewright.operators import udfs as U

    df = spark.createDataFrame([("ab",), (None,)], "s string")
    up = U.scalar_udf(U.null_safe(lambda s: s.upper(), ""), "string")
    assert sorted(r.u for r in df.select(up("s").alias("u")).collect()) == ["", "AB"]

    def total(batches):
        yield pd.DataFrame({"id": [sum(int(b["id"].sum()) for b in batches)]})

    sums = U.map_partitions(spark.range(0, 50_000, 1, 2), total, "id long").collect()
    assert len(sums) == 2 and sum(r.id for r in sums) == sum(range(50_000))


def test_file_round_trips(spark, tmp_path):
    from tablewright.sources import files as S

    df = spark.createDataFrame([(i, f" name {i} ", None if i % 3 else "x") for i in range(50)], "id long, name string, t string")
    base = str(tmp_path)
    S.csv_sink(df, base + "/csv")
    back = S.csv_scan(spark, base + "/csv", "id long, name string, t string")
    assert same_rows(back, df)
    S.write_max_records(df, base + "/capped", 7)
    assert all(spark.read.parquet(f).count() <= 7 for f in S.output_files(base + "/capped"))
    assert spark.read.parquet(base + "/capped").count() == 50
    cap = S.write_target_size(df, base + "/sized", 2000)
    assert cap < 50 and spark.read.parquet(base + "/sized").count() == 50
    assert len(S.output_files(base + "/sized")) >= 50 / cap
    S.text_sink(df, base + "/txt", ["id", "name"])
    assert S.text_scan(spark, base + "/txt").count() == 50
    src = S.with_source_file(spark.read.parquet(base + "/capped"))
    assert src.where(F.col("source_stem").endswith(".parquet")).count() == 0
    os.makedirs(base + "/raw")
    with open(base + "/raw/a.csv", "w") as f:
        f.write("id,v\n1,2\nbad,3\n")
    perm = S.csv_read_mode(spark, base + "/raw", "id int, v int", "PERMISSIVE").cache()
    assert perm.where("_corrupt_record IS NOT NULL").count() == 1
    assert S.csv_read_mode(spark, base + "/raw", "id int, v int", "DROPMALFORMED").collect()[0].id == 1
    with pytest.raises(Exception):
        S.csv_read_mode(spark, base + "/raw", "id int, v int", "FAILFAST").collect()
    lines = S.lines_with_position(spark, base + "/raw")
    assert [(r.line_no, r.value) for r in lines.orderBy("line_no").collect()] == [(1, "id,v"), (2, "1,2"), (3, "bad,3")]


def test_analytic_recipes(spark):
    from tablewright.operators import analytics as AN

    facts = spark.createDataFrame([(1, "p"), (1, "q"), (1, "q"), (2, "p"), (3, "p"), (3, "q"), (3, "r"), (4, None)],
                                  "c long, item string")
    req = spark.createDataFrame([("p",), ("q",)], "item string")
    assert sorted(r.c for r in AN.relational_division(facts, req, "c", "item").collect()) == [1, 3]

    # Made-up staff: id, name, pay, boss.
    emp = spark.createDataFrame([(1, "a", 100, None), (2, "b", 120, 1), (3, "c", 90, 1), (4, "d", 95, 3), (5, "e", 1, 9)],
                                "id long, name string, pay long, boss long")
    assert [r.id for r in AN.exceeds_parent(emp, "id", "boss", "pay", "name").collect()] == [2, 4]
    above = AN.above_group_average(emp.withColumn("g", F.lit("x")), "g", "pay")
    assert sorted(r.id for r in above.collect()) == [1, 2, 3, 4]

    calls = spark.createDataFrame([(1, 2, 5), (2, 1, 7), (3, 1, 1), (None, 4, 2), (4, None, 3)], "a long, b long, w long")
    pairs = {(r.a, r.b): (r.n, r.total) for r in AN.undirected_pair_stats(calls, "a", "b", "w").collect()}
    assert pairs == {(1, 2): (2, 12), (1, 3): (1, 1), (None, 4): (2, 5)}

    wide = spark.createDataFrame([(2020, 1, 2), (2021, 1, 1), (2022, 3, None)], "y long, w1 long, w2 long")
    names = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "k long, nm string")
    got = {r.id: (r.appearances, r.nm) for r in AN.count_across_columns(wide, ["w1", "w2"], names, "k").collect()}
    assert got == {1: (3, "one"), 2: (1, "two"), 3: (1, "three")}

    totals = spark.createDataFrame([(1, 3000), (2, 4000), (3, 10000)], "m long, total long")
    pc = [r.pct_change for r in AN.period_change(totals, ["m"]).orderBy("m").collect()]
    assert pc == [None, 25.0, 60.0]
    growth = [r.pct_change for r in AN.period_change(totals, ["m"], base="previous").orderBy("m").collect()]
    assert growth[1] == pytest.approx(100 / 3) and growth[2] == 150.0

    ev = spark.createDataFrame([(1, 1, "start", 0.5), (1, 1, "end", 1.5), (1, 2, "start", 1.0), (1, 2, "end", 4.0),
                                (1, 3, "start", 9.0), (2, 1, "end", 3.0)], "m long, p long, kind string, t double")
    dur = {r.m: r.avg_duration for r in AN.paired_event_duration(ev, "m", "p", "kind", "t").collect()}
    assert dur == {1: 2.0}

    out = AN.sql_over_views(spark, {"tw_calls": calls}, "WITH c AS (SELECT * FROM tw_calls) SELECT count(*) AS n FROM c")
    assert out.first().n == 5


def test_consecutive_runs_with_a_hot_group(spark):
    from tablewright.operators import analytics as AN
    from tablewright.plans.quotes import consecutive_runs as window_runs

    # One group holds most rows; statuses repeat, include NULL and recur after a gap.
    pattern = ["a", "a", None, None, "b", "a", "a", "a", "b", None]
    rows = [("hot", i, pattern[i % len(pattern)]) for i in range(400)] + [("cold", i, "x") for i in range(3)]
    df = spark.createDataFrame(rows, "g string, o long, s string")
    got = AN.consecutive_runs(df, "g", ["o"], "s", {"start": F.min("o"), "end": F.max("o")})
    want = window_runs(df, ["g"], "o", F.col("s"), status_name="s")
    norm = sorted(((r.g, r.s, r.start, r.end, r.n) for r in got.collect()), key=_key)
    ref = sorted(((r.g, r.s, r.start_date, r.end_date, r.n_days) for r in want.collect()), key=_key)
    assert norm == ref


def test_pack_long_int_orders_like_the_pair(spark):
    from tablewright.functions.parsing import pack_long_int, unpack_long_int

    pairs = [(-5, 3), (-5, -2147483648), (0, 2147483647), (1546300800, 1), (1546300800, 5), (-(1 << 40), 0), (1 << 50, -7)]
    df = spark.createDataFrame(pairs, "a long, b int").withColumn("p", pack_long_int("a", "b"))
    a, b = unpack_long_int("p")
    rows = df.select("a", "b", "p", a.alias("a2"), b.alias("b2")).collect()
    assert all(r.a == r.a2 and r.b == r.b2 for r in rows)
    assert [(r.a, r.b) for r in sorted(rows, key=lambda r: r.p)] == sorted(pairs)
