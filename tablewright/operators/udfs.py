"""Python functions on Spark data, for logic no built-in expression covers.

Every UDF here is Arrow-batched (``useArrow=True`` or pandas), never pickled row by row.
Prefer built-ins: a Python UDF leaves generated code and blocks filter pushdown through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a Python function of plain values as an Arrow-batched UDF."""
    return F.udf(fn, return_type, useArrow=True)


def null_safe(fn: Callable, default=""):
    """A function that returns ``default`` for a NULL first argument.

    The guard sits inside the function: an outer ``when`` does not stop Spark from
    calling a UDF on NULL rows.
    """

    def guarded(value, *rest):
        if value is None:
            return default
        return fn(value, *rest)

    return guarded


def register_sql_udf(spark: SparkSession, name: str, fn: Callable, return_type: str) -> None:
    """Make ``fn`` callable from SQL, ``expr`` and ``F.call_udf`` under ``name``."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
                   with_index: bool = False) -> DataFrame:
    """Run ``fn`` once over each partition, which it gets batch by batch; ``with_index`` adds ``partition``."""
    src = df.withColumn("partition", F.spark_partition_id()) if with_index else df
    return src.mapInPandas(fn, schema)


def flat_map(df: DataFrame, expr: Column, out: str = "value") -> DataFrame:
    """One row in, any number out, from an array-valued expression."""
    return df.select("*", F.explode(expr).alias(out))
