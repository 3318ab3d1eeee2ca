"""Exact order statistics of groups of any size, by narrowing histograms."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.tables import stored

#: Cells into which a round cuts each range that still holds a wanted value.
CELLS = 2048


def _cell(value: str, lo: str, hi: str):
    """Which cell of ``lo`` to ``hi`` holds the value; greater values never get a smaller cell."""
    share = (F.col(value) - F.col(lo)) / (F.col(hi) - F.col(lo))
    return F.when(F.col(value) == F.col(hi), F.lit(CELLS)).otherwise(F.least(F.floor(share * CELLS), F.lit(CELLS - 1)).cast("int"))


def group_quantiles(df: DataFrame, by: str, value: str, shares: dict[str, float], count: str = "n") -> DataFrame:
    """For each group the smallest value that a given share of its values doesn't exceed.

    ``shares`` maps output names to shares from 0 to 1.  Results are values that occur, never estimates.
    Each round counts the values in cells of the ranges that may hold a wanted one, keeps the cell that does and
    goes on inside it, until its least and greatest values are equal.  Only counts are shuffled, so a
    group may hold any part of the rows.  A NULL group is a group; NULL values don't count.  Values are
    compared as doubles and must be finite.
    """
    rows = stored(df.where(F.col(value).isNotNull()).select(F.col(by).alias("g"), F.col(value).cast("double").alias("v")), "quantile-values")
    totals = rows.groupBy("g").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    parts = []
    for name, share in shares.items():
        exact = Fraction(str(share))
        rank = F.expr(f"greatest(1BD, (CAST(n AS DECIMAL(20,0)) * {exact.numerator} + {exact.denominator - 1}) div {exact.denominator})")
        parts.append(F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")))
    wanted = stored(totals.withColumn("w", F.explode(F.array(*parts))).select("g", "n", "lo", "hi", "w.name", "w.rank"), "quantile-ranges")

    while not wanted.where("lo < hi").isEmpty():
        ranges = wanted.where("lo < hi").select(F.col("g").alias("rg"), "lo", "hi").distinct()
        inside = rows.join(ranges, F.col("g").eqNullSafe(F.col("rg")) & F.col("v").between(F.col("lo"), F.col("hi")))
        cells = inside.groupBy("rg", "lo", "hi", _cell("v", "lo", "hi").alias("cell")).agg(
            F.count("v").alias("cell_n"), F.min("v").alias("cell_lo"), F.max("v").alias("cell_hi")
        )
        up_to = Window.partitionBy("rg", "lo", "hi").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cells = cells.withColumn("through", F.sum("cell_n").over(up_to)).withColumnsRenamed({"lo": "range_lo", "hi": "range_hi"})
        holds = (
            F.col("g").eqNullSafe(F.col("rg")) & (F.col("lo") == F.col("range_lo")) & (F.col("hi") == F.col("range_hi"))
            & (F.col("rank") <= F.col("through")) & (F.col("rank") > F.col("through") - F.col("cell_n"))
        )
        narrowed = wanted.where("lo < hi").join(cells, holds).select(
            "g", "n", F.col("cell_lo").alias("lo"), F.col("cell_hi").alias("hi"), "name", (F.col("rank") - F.col("through") + F.col("cell_n")).alias("rank")
        )
        wanted = stored(narrowed.unionByName(wanted.where("lo = hi")), "quantile-ranges")
    chosen = [F.max(F.when(F.col("name") == name, F.col("lo"))).alias(name) for name in shares]
    return wanted.groupBy("g", "n").agg(*chosen).select(F.col("g").alias(by), F.col("n").alias(count), *shares)
