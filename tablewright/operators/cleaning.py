"""Projection, filtering, NULL handling, schema checks and unions.

Single built-in calls (``select``, ``where``, ``fillna``...) are used directly by the jobs;
the functions here add a rule on top: NULL-safe filters that still push down, first
non-blank values, schema enforcement that splits instead of failing, schema drift as a
table, and unions that line columns up by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add or replace many columns in one projection (one analysis pass, not one per column)."""
    return df.withColumns(exprs)


def exclude_keep_nulls(df: DataFrame, col: str, value) -> DataFrame:
    """Remove rows equal to ``value`` but keep NULL rows.

    Written as ``c IS NULL OR c != v``, the form Parquet filter pushdown understands;
    ``coalesce(c, x) != v`` would not reach the scan.
    """
    c = F.col(col)
    return df.where(c.isNull() | (c != F.lit(value)))


def case_when(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching rule wins; no match (or NULL input) gives ``default``."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def first_non_blank(*cols: str | Column) -> Column:
    """First value that is neither NULL nor the empty string, left to right (no trimming)."""
    return F.coalesce(*[F.nullif(_c(c), F.lit("")) for c in cols])


def coalesce_columns(*cols: str | Column, default=None) -> Column:
    """First non-NULL value, left to right, else ``default``."""
    parts = [_c(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def clean_numeric(c: str | Column, type_name: str = "int") -> Column:
    """Text to a number; NULL when it does not parse (ANSI mode never raises here)."""
    return _c(c).try_cast(type_name)


def cast_columns(df: DataFrame, types: dict[str, str | T.DataType], strict: bool = False) -> DataFrame:
    """Cast named columns by type name or ``DataType``.

    With ``strict`` a bad value raises (ANSI ``cast``); otherwise it becomes NULL
    (``try_cast``).  Other columns are untouched and keep their positions.
    """
    def conv(c: str) -> Column:
        t = types[c]
        return (F.col(c).cast(t) if strict else F.col(c).try_cast(t)).alias(c)

    return df.select(*[conv(c) if c in types else F.col(c) for c in df.columns])


def enforce_not_null(df: DataFrame, required: Sequence[str], report: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(valid, violations)`` for NOT NULL rules.

    ``valid`` holds rows with every required field present.  ``violations`` has one row per
    (row, missing field): the ``report`` columns, ``field`` and ``reason`` = 'null'.
    Together they account for every input row, and nothing raises.
    """
    ok = F.lit(True)
    for r in required:
        ok = ok & F.col(r).isNotNull()
    valid = df.where(ok)
    missing = F.filter(
        F.array(*[F.when(F.col(r).isNull(), F.lit(r)) for r in required]), lambda x: x.isNotNull()
    )
    violations = (
        df.where(~ok)
        .select(*report, F.explode(missing).alias("field"))
        .withColumn("reason", F.lit("null"))
    )
    return valid, violations


def misfits(typed: dict[str, Column]) -> Column:
    """Names of the stored columns whose value has no typed form, in alphabetical order.

    ``typed`` maps stored columns to typed expressions of them; a NULL breaks no rule.
    """
    broken = [F.when(F.col(name).isNotNull() & typed[name].isNull(), F.lit(name)) for name in sorted(typed)]
    return F.filter(F.array(*broken), lambda name: name.isNotNull())


def enforce_schema(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Cast to ``schema`` with ``try_cast``; rows breaking a type or NOT NULL go to violations.

    Returns ``(valid, violations)`` where violations carry the raw row as JSON and the
    names of the failing fields.
    """
    casts, broken = [], []
    for f in schema.fields:
        raw = F.col(f.name)
        typed = raw.try_cast(f.dataType)
        casts.append(typed.alias(f.name))
        bad = (raw.isNotNull() & typed.isNull())
        if not f.nullable:
            bad = bad | raw.isNull()
        broken.append(F.when(bad, F.lit(f.name)))
    failing = F.filter(F.array(*broken), lambda x: x.isNotNull())
    tagged = df.select(*casts, failing.alias("_failing"), F.to_json(F.struct(*df.columns)).alias("_raw"))
    valid = tagged.where(F.size("_failing") == 0).select(*[f.name for f in schema.fields])
    violations = tagged.where(F.size("_failing") > 0).select(F.col("_raw").alias("row"), F.col("_failing").alias("fields"))
    return valid, violations


def _schema_side(df: DataFrame, prefix: str) -> DataFrame:
    """``column_name, {prefix}_position, {prefix}_type, {prefix}_non_null`` for one table.

    Positions and types come from the schema; the filled counts from one aggregate.
    """
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        f"column_name string, {prefix}_position int, {prefix}_type string",
    )
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    long_counts = counts.unpivot([], df.columns, "column_name", f"{prefix}_non_null")
    return meta.join(long_counts, "column_name")


def schema_drift(left: DataFrame, right: DataFrame) -> DataFrame:
    """Column-by-column comparison of two tables: position, type and filled count per side."""
    l, r = _schema_side(left, "left"), _schema_side(right, "right")
    j = l.join(r, "column_name", "full")
    return j.select(
        "column_name", "left_position", "right_position", "left_type", "right_type",
        F.col("left_non_null").cast("long"), F.col("right_non_null").cast("long"),
        (F.col("left_type").isNotNull() & F.col("right_type").isNotNull() & (F.col("left_type") == F.col("right_type")))
        .alias("same_type"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates; column counts must match."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union by name in the first input's column order; extra columns are dropped."""
    cols = dfs[0].columns
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d.select(*cols))
    return out


def union_missing_columns(dfs: Sequence[DataFrame], default_text: str | None = "NA") -> DataFrame:
    """Union by name; a column a side lacks is ``default_text`` if textual, else NULL.

    NULLs already present stay NULL.  Types come from the first input that has the column.
    """
    types: dict[str, T.DataType] = {}
    order: list[str] = []
    for d in dfs:
        for f in d.schema.fields:
            if f.name not in types:
                types[f.name] = f.dataType
                order.append(f.name)
    filled = []
    for d in dfs:
        have = set(d.columns)
        cols = []
        for name in order:
            if name in have:
                cols.append(F.col(name).cast(types[name]).alias(name))
            elif isinstance(types[name], T.StringType) and default_text is not None:
                cols.append(F.lit(default_text).alias(name))
            else:
                cols.append(F.lit(None).cast(types[name]).alias(name))
        filled.append(d.select(*cols))
    return union_all(*filled)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row or projected distinct."""
    return (df.select(*cols) if cols else df).distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key: the first by ``order``, or any row when no order is given."""
    if not order:
        return df.dropDuplicates(list(keys))
    best = F.min_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_r")).select("_r.*")
