"""Grouping, folds, pivots, heavy hitters and load counters.

All of these are single ``groupBy().agg()`` plans (partial aggregation before the
shuffle), so a hot key costs one partial row per map task, not a task of its own.
Per-group lists are only built where the list is the result and its size is bounded by
the caller's data (for example the titles one user rated).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.parsing import strict_int


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], aggs: dict[str, Column]) -> DataFrame:
    """Named aggregates per group (covers reduceByKey-style sums, counts, means, maxima)."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])


def count_by(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    """Frequency table of key values (countByKey / countByValue)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def mean_by_key(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    """Mean per key, merged from partial (sum, count) pairs by the aggregate itself."""
    return df.groupBy(key).agg(F.avg(value).alias(out))


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, max, mean and population standard deviation of non-NULL values."""
    c = F.col(col)
    return df.where(c.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.sum(c).alias("total"), F.max(c).alias("max"),
        F.avg(c).alias("mean"), F.stddev_pop(c).alias("stddev_pop"),
    )


def fold_aggregate(df: DataFrame, keys: Sequence[str], col: str, order: Sequence[str]) -> DataFrame:
    """Per group: the values in ``order`` and their sum, in one aggregation pass."""
    ev = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(col).alias("_v"))))
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        ev.alias("_ev"), F.sum(col).alias("total"), F.count(F.lit(1)).alias("n")
    ).select(*keys, F.transform("_ev", lambda e: e["_v"]).alias("values"), "total", "n")


def conditional_counts(df: DataFrame, keys: Sequence[str], conditions: dict[str, Column],
                       total: str = "total") -> DataFrame:
    """Row count plus one count per condition, per group (rows, not non-NULL keys)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total), *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )


def collect_by_key(df: DataFrame, key: str | Column, value: str, out: str = "values") -> DataFrame:
    """Sorted values per stored or computed key, duplicates kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))


def group_concat(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",", distinct: bool = False,
                 out: str = "joined") -> DataFrame:
    """A group's strings joined in ascending order (deterministic, unlike arrival order)."""
    values = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*keys).agg(F.array_join(F.sort_array(values), sep).alias(out))


def merge_arrays(df: DataFrame, keys: Sequence[str], col: str, out: str = "merged") -> DataFrame:
    """All of a group's array elements in one sorted array, duplicates kept."""
    return df.groupBy(*keys).agg(F.sort_array(F.flatten(F.collect_list(col))).alias(out))


def first_last_by(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """First and last ``value`` per group by an explicit order (orderBy + groupBy does not guarantee it)."""
    o = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.min_by(value, o).alias("first"), F.max_by(value, o).alias("last"))


def frequent_keys(df: DataFrame, keys: Sequence[str], support: float, exact: bool = True) -> DataFrame:
    """Heavy hitters on a (composite) key: at least ``support`` of the rows.

    ``freqItems`` proposes candidates in one pass (it may over-report); with ``exact`` the
    candidates are recounted, which costs one more pass but returns precise counts.
    """
    keyed = df.select(F.struct(*keys).alias("_k"))
    cand = keyed.freqItems(["_k"], support).select(F.explode("_k_freqItems").alias("_k"))
    if not exact:
        return cand.select("_k.*")
    total = df.count()
    frac = Fraction(support).limit_denominator(1_000_000)
    counts = keyed.join(F.broadcast(cand), "_k").groupBy("_k").agg(F.count(F.lit(1)).alias("n_rows"))
    kept = counts.where(F.col("n_rows") * frac.denominator >= F.lit(total * frac.numerator))
    return kept.select("_k.*", "n_rows", (F.col("n_rows") / F.lit(max(total, 1))).alias("share"))


def quality_counters(df: DataFrame, col: str) -> DataFrame:
    """Rows seen, rows whose text is not a valid integer, and the sum of valid values.

    An aggregate, not an accumulator: re-running or retrying never changes the counts.
    """
    v = strict_int(col)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(v.isNull()).alias("bad_rows"),
        F.sum(v.cast("long")).alias("sum_valid"),
    )


def observed_quality(df: DataFrame, col: str):
    """``(df, observation)``: the same counters gathered while another action runs over ``df``."""
    from pyspark.sql import Observation

    obs = Observation("quality")
    v = strict_int(col)
    watched = df.observe(
        obs, F.count(F.lit(1)).alias("total_rows"), F.count_if(v.isNull()).alias("bad_rows"),
        F.sum(v.cast("long")).alias("sum_valid"),
    )
    return watched, obs


def pivot(df: DataFrame, keys: Sequence[str], col: str, agg: Column, values: Sequence | None = None) -> DataFrame:
    """Long to wide; a missing cell is NULL.  Passing ``values`` skips the discovery job."""
    g = df.groupBy(*keys)
    p = g.pivot(col, list(values)) if values is not None else g.pivot(col)
    return p.agg(agg)


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "name", value: str = "value",
            drop_nulls: bool = False) -> DataFrame:
    """Wide to long in one scan; NULL cells are kept unless ``drop_nulls``."""
    out = df.unpivot(list(ids), list(cols), name, value)
    return out.where(F.col(value).isNotNull()) if drop_nulls else out


def collapse_to_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Merge rows per key taking each column's maximum separately (may match no input row)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])
