"""Analytic recipes as generic operators: division, parent comparisons, pair statistics.

The jobs in ``tablewright.plans`` apply these to named tables; here they take column
names so the same plan serves any table of the right shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def relational_division(facts: DataFrame, required: DataFrame, entity: str, item: str) -> DataFrame:
    """Entities having every required item (each counted once, other items ignored).

    Each entity's set of matched items
    (never larger than the required set) is combined map-side and shuffled once, so an
    entity with many rows never gathers them in one task.
    """
    need = required.select(F.col(item)).distinct()
    n_required = need.count()
    matched = facts.select(entity, item).join(need, item, "left_semi")
    return (
        matched.groupBy(entity).agg(F.size(F.collect_set(item)).alias("_n"))
        .where(F.col("_n") == F.lit(n_required)).select(entity)
    )


def exceeds_parent(df: DataFrame, id_col: str, parent: str, value: str, name: str | None = None) -> DataFrame:
    """Rows whose ``value`` is strictly above their parent's (roots and orphans drop out).

    ``id_col`` must be unique.  The parent side is one row per id, so the join cannot
    multiply rows; a parent with many children is a skewed key on the child side only,
    which adaptive skew-join splitting handles (or a run-time broadcast when small).
    """
    cols = [F.col(id_col).alias(parent), F.col(value).alias(f"parent_{value}")]
    if name:
        cols.append(F.col(name).alias(f"parent_{name}"))
    parents = df.select(*cols)
    kids = df.where(F.col(parent).isNotNull() & F.col(value).isNotNull())
    return kids.join(parents, parent).where(F.col(value) > F.col(f"parent_{value}"))


def above_group_average(df: DataFrame, by: Sequence[str] | str, value: str, out: str = "group_avg") -> DataFrame:
    """Rows strictly above their group's mean; the means are an aggregate joined back
    (broadcast at run time by adaptive execution when small, with no sizing pass)."""
    keys = [by] if isinstance(by, str) else list(by)
    means = df.groupBy(*keys).agg(F.avg(value).alias(out))
    return df.join(means, keys).where(F.col(value) > F.col(out))


def unordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """``(smaller, larger)`` with NULL first, so (a, b) and (b, a) agree."""
    swap = b.isNull() | (b < a)
    return F.when(swap, b).otherwise(a), F.when(swap, a).otherwise(b)


def undirected_pair_stats(df: DataFrame, a: str, b: str, weight: str) -> DataFrame:
    """Count and total weight per unordered pair ``{a, b}``."""
    x, y = unordered_pair(F.col(a), F.col(b))
    return df.groupBy(x.alias("a"), y.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(weight).alias("total")
    )


def count_across_columns(wide: DataFrame, cols: Sequence[str], dim: DataFrame | None = None,
                         dim_key: str | None = None) -> DataFrame:
    """How often each id appears across several columns (one scan), optionally named.

    Ids never seen are absent; NULL cells are not ids.
    """
    long = wide.select(*cols).unpivot([], list(cols), "_role", "id").where(F.col("id").isNotNull())
    counts = long.groupBy("id").agg(F.count(F.lit(1)).alias("appearances"))
    if dim is None:
        return counts
    d = dim.withColumnRenamed(dim_key, "id")
    return counts.join(d, "id")


def period_change(totals: DataFrame, order: Sequence[str], total: str = "total", base: str = "current") -> DataFrame:
    """Previous period's total and the percentage change.

    ``base='current'`` divides by this period's total, ``'previous'`` by the previous one
    (the usual growth rate); NULL for the first period or a zero base.  The window runs
    over one row per period, so its single partition stays small.
    """
    w = Window.orderBy(*order)
    t = totals.withColumn("prev_total", F.lag(total).over(w))
    den = F.col(total) if base == "current" else F.col("prev_total")
    pct = (F.col(total) - F.col("prev_total")).cast("double") * 100 / den.cast("double")
    return t.withColumn("pct_change", F.when(F.col("prev_total").isNotNull() & (den != 0), pct))


def paired_event_duration(df: DataFrame, entity: str, process: str, kind: str, ts: str,
                          start: str = "start", end: str = "end") -> DataFrame:
    """Mean of ``max(end ts) - max(start ts)`` per process, per entity; unpaired processes are ignored."""
    per_process = df.groupBy(entity, process).agg(
        F.max(F.when(F.col(kind) == start, F.col(ts))).alias("_s"),
        F.max(F.when(F.col(kind) == end, F.col(ts))).alias("_e"),
    ).where(F.col("_s").isNotNull() & F.col("_e").isNotNull())
    return per_process.groupBy(entity).agg(F.avg(F.col("_e") - F.col("_s")).alias("avg_duration"))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str, scope: str = "session") -> DataFrame:
    """Register DataFrames as session (or ``global_temp``) views and run SQL over them."""
    for name, df in tables.items():
        if scope == "global":
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return spark.sql(sql)


def multi_join(base: DataFrame, steps: Sequence[tuple[DataFrame, Column | str | list[str], str]]) -> DataFrame:
    """A chain of joins: each step is ``(table, condition or keys, how)``."""
    out = base
    for table, on, how in steps:
        out = out.join(table, on, how)
    return out


def consecutive_runs(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column | str], status: str,
                     aggs: dict[str, Column] | None = None) -> DataFrame:
    """Gaps and islands: one row per maximal run of equal ``status`` (NULL equals NULL).

    Rows are numbered within the group (``i``) and within (group, status) (``j``); rows of
    one run share ``i - j``.  Both numberings are the skew-safe ones from
    ``tablewright.operators.ordering``, so a group holding a third of the table is split
    over many tasks.  ``aggs`` are computed per run; ``n`` (run length) is always added.
    """
    from tablewright.operators.ordering import row_number_by

    keys = [by] if isinstance(by, str) else list(by)
    i = row_number_by(df, keys, order, out="_i")
    ij = row_number_by(i, keys + [status], order, out="_j")
    runs = ij.withColumn("_run", F.col("_i") - F.col("_j"))
    extra = [e.alias(n) for n, e in (aggs or {}).items()]
    return runs.groupBy(*keys, status, "_run").agg(*extra, F.count(F.lit(1)).alias("n")).drop("_run")
