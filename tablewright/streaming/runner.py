"""Start, drain and stop streaming queries; read back what they emitted.

Builders elsewhere return DataFrames; only this module starts queries, so a job decides
its trigger, sink and checkpoint in one place.  ``availableNow`` drains everything that
has landed in bounded micro-batches and then stops, which suits scheduled jobs and tests.
Restarting with the same checkpoint resumes from the saved offsets and state.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables import remove_folder


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SEVERAL_STATEFUL_STEPS = "spark.sql.streaming.statefulOperator.allowMultiple"


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply settings while a query starts, then restore the session's own values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _shuffle_partitions(spark: SparkSession, n: int | None, rocksdb: bool = False):
    """Settings a stateful query fixes on its first run and keeps in its checkpoint.

    ``n`` is the number of state partitions, one for each core by default: every batch writes a
    file for each of them, however few rows it has.  ``rocksdb`` keeps state in RocksDB on local
    disk instead of the executor heap, for state that grows large (every key ever seen).
    """
    n = n or min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(n)}
    if rocksdb:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    return _session_settings(spark, settings)


def _start(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: Whole results that stay on disk: the newest, and the one before for those who are reading it.
KEPT_RESULTS = 2


def run_complete(stream: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None,
                 available_now: bool = True, processing_time: str | None = None, timeout: float | None = None,
                 rocksdb: bool = False, until_idle: bool = False):
    """Run an aggregating stream in complete mode; each micro-batch's whole result is
    written to ``{out}/epoch={batch_id}`` (re-running a batch rewrites the same folder).

    Of the results that this run wrote, only the last two are kept."""
    written: list[str] = []

    def emit(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/epoch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > KEPT_RESULTS:
            remove_folder(batch.sparkSession, written.pop(0))

    spark = stream.sparkSession
    with _shuffle_partitions(spark, state_partitions, rocksdb):
        writer = stream.writeStream.outputMode("complete").foreachBatch(emit).option("checkpointLocation", checkpoint)
        query = _start(writer, available_now, processing_time)
    return _finish(query, timeout, until_idle)


def run_update(stream: DataFrame, out: str, checkpoint: str, state_partitions: int | None = None,
               available_now: bool = True, timeout: float | None = None, rocksdb: bool = False):
    """Run an aggregating stream in update mode: each batch writes only the changed rows.

    The stream may hold one stateful step.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={batch_id}")

    spark = stream.sparkSession
    # With one stateful step, late rows are judged by the batch's own watermark, not the one before.
    with _shuffle_partitions(spark, state_partitions, rocksdb), _session_settings(spark, {SEVERAL_STATEFUL_STEPS: "false"}):
        writer = stream.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
        query = _start(writer, available_now, None)
    return _finish(query, timeout)


def run_append(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
               available_now: bool = True, processing_time: str | None = None, timeout: float | None = None,
               state_partitions: int | None = None, until_idle: bool = False):
    """Append rows to a file sink; its commit log makes each row appear once across restarts."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", out).option(
        "checkpointLocation", checkpoint
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    with _shuffle_partitions(stream.sparkSession, state_partitions):
        query = _start(writer, available_now, processing_time)
    return _finish(query, timeout, until_idle)


def _finish(query, timeout: float | None, until_idle: bool = False):
    """Wait for the end, for ``timeout`` seconds, or until all that has landed is processed."""
    if until_idle:
        query.processAllAvailable()
        query.stop()
    elif timeout is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_complete(spark: SparkSession, out: str) -> DataFrame:
    """The newest whole result written by :func:`run_complete`."""
    emitted = spark.read.parquet(out)
    last = emitted.agg(F.max("epoch").alias("m")).first()["m"]
    return emitted.where(F.col("epoch") == F.lit(last)).drop("epoch")


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Final rows of :func:`run_update` output: for each key, its row from the last batch that changed it."""
    emitted = spark.read.parquet(out)
    best = F.max_by(F.struct(*[c for c in emitted.columns if c not in keys and c != "epoch"]), F.col("epoch"))
    return emitted.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*")
