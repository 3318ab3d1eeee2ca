"""The stream runner: drain, restart from a checkpoint, and match the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.streaming import runner


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, "k string, v long").coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, name + ".parquet"))


@pytest.mark.parametrize("rocksdb", [False, True])
def test_restart_adds_no_duplicates(spark, tmp_path, rocksdb):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    batches = [[("a", 1), ("b", 2)], [("a", 3), (None, 4)], [("b", 5), ("a", 6)]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1).parquet(landing)
        totals = stream.groupBy("k").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"))
        runner.run_complete(totals, out, ckpt, state_partitions=2, rocksdb=rocksdb)

    _land(spark, landing, batches[0], "f0")
    _land(spark, landing, batches[1], "f1")
    run()
    _land(spark, landing, batches[2], "f2")
    run()
    got = {r.k: (r.total, r.n) for r in runner.latest_complete(spark, out).collect()}
    assert got == {"a": (10, 3), "b": (7, 2), None: (4, 1)}


def test_state_has_no_more_partitions_than_cores(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        counts = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).groupBy("id").count()
        runner.run_update(counts, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([f for f in os.listdir(tmp_path / "ckpt" / "state" / "0") if f.isdigit()]) == spark.sparkContext.defaultParallelism
