"""File readers and field helpers on small inputs with missing and odd values."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.text import split_to_columns, upper_prefix
from tablewright.operators.cleaning import enforce_schema
from tablewright.operators.nested import explode_maps, flatten_array, map_from_columns
from tablewright.sources.files import json_scan, parse_delimited, whole_text_scan
from tablewright.tables import run_folder


def test_json_lines_come_back_with_and_without_a_schema(spark, sf001):
    events = spark.read.parquet(f"{sf001}/events.parquet").select("event_id", "user_id", "event_type", "value")
    out = run_folder(spark, "events-json")
    events.write.json(out)
    rows = sorted(map(tuple, events.collect()), key=str)
    assert sorted(map(tuple, json_scan(spark, out, events.schema).collect()), key=str) == rows
    assert sorted(map(tuple, json_scan(spark, out).select(*events.columns).collect()), key=str) == rows


def test_whole_files(spark):
    out = run_folder(spark, "texts")
    spark.createDataFrame([("a\nb",), ("c",)], "value string").coalesce(1).write.text(out)
    found = whole_text_scan(spark, out).collect()
    assert [r.content for r in found] == ["a\nb\nc\n"] and found[0].path.endswith(".txt")


def test_delimited_lines(spark):
    lines = spark.createDataFrame([("1|x|2.5",), ("two||",), ("3",), ("",), (None,)], "value string")
    got = parse_delimited(lines, r"\|", [(0, "id", "int"), (2, "price", "double"), (1, "name", "string")]).collect()
    assert [tuple(r) for r in got] == [(1, 2.5, "x"), (None, None, ""), (3, None, None), (None, None, None), (None, None, None)]


def test_named_parts_of_a_text(spark):
    df = spark.createDataFrame([("Ann Lee",), ("Bo",), ("a b c",), ("",), (None,)], "t string")
    got = df.select(*split_to_columns("t", " ", ["first", "last"]), upper_prefix("t").alias("p")).collect()
    assert [tuple(r) for r in got] == [("Ann", "Lee", "AN"), ("Bo", None, "BO"), ("a", "b", "A "), ("", None, None), (None, None, None)]


def test_maps_and_nested_lists(spark):
    df = spark.createDataFrame([("k", 1, [[1, 2], [], [3]]), (None, None, [[4], None]), ("z", 2, None)], "k string, v int, n array<array<int>>")
    got = df.select(map_from_columns("k", "v").alias("m"), flatten_array("n").alias("f")).collect()
    assert [tuple(r) for r in got] == [({"k": 1}, [1, 2, 3]), ({"unknown": None}, None), ({"z": 2}, None)]
    lists = df.groupBy().agg(F.collect_list(map_from_columns("k", "v")).alias("maps")).withColumn("id", F.lit(7))
    assert sorted(map(tuple, explode_maps(lists, "maps").collect()), key=str) == [(7, "k", 1), (7, "unknown", None), (7, "z", 2)]


def test_types_are_enforced_and_misfits_reported(spark, odd):
    raw = spark.read.parquet(f"{odd}/purchases.parquet").select("purchase_id", "qty_text", "purchased_on")
    schema = T.StructType().add("purchase_id", "long", False).add("qty_text", "integer").add("purchased_on", "date", False)
    valid, violations = enforce_schema(raw, schema)
    assert valid.count() + violations.count() == raw.count() and valid.dtypes == [("purchase_id", "bigint"), ("qty_text", "int"), ("purchased_on", "date")]
    named = violations.select("fields", F.from_json("row", raw.schema).alias("r")).select("fields", "r.*")
    missing = raw.where("purchased_on IS NULL").count()
    assert missing > 0 and named.where("purchased_on IS NULL AND array_contains(fields, 'purchased_on')").count() == missing
    assert named.where("qty_text = 'two' AND NOT array_contains(fields, 'qty_text')").count() == 0
