"""Joins: lookups, range and floor joins as equi-joins, and skew-resistant equi-joins.

Every operator here returns exactly the rows of the plain join it stands for; the
variants differ only in how the work is spread over tasks.  Spark broadcasts a side whose
size it finds small; nothing here forces it to.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import carry_forward, global_index


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def join_on(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Equi- or expression join; both key columns survive and NULL keys never match."""
    return left.join(right, condition, how)


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str] | str, how: str = "inner",
               null_safe: bool = False) -> DataFrame:
    """Join on shared column names, keeping one copy of each key.

    With ``null_safe`` NULL keys match each other, as in a key-value pair join.
    """
    keys = _names(keys)
    if not null_safe:
        return left.join(right, keys, how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*key_cols, *rest_l, *rest_r)


def lookup_enrich(df: DataFrame, key: str, mapping: DataFrame, mapping_key: str,
                  value_cols: Sequence[str]) -> DataFrame:
    """Dictionary lookup: adds ``value_cols`` for ``key``; unknown keys give NULL.

    ``mapping`` must have unique keys, so the row count never changes.
    """
    m = mapping.select(F.col(mapping_key).alias("_lookup_key"), *value_cols)
    out = df.join(m, df[key] == m["_lookup_key"], "left")
    return out.drop("_lookup_key")


def _block(value: Column, level: Column) -> Column:
    """The aligned block of ``2 ** level`` numbers that holds ``value``."""
    return F.call_function("shiftright", F.floor(value).cast("long"), level)


def range_join(points: DataFrame, ranges: DataFrame, x: str, lo: str, hi: str, how: str = "left") -> DataFrame:
    """Theta join ``lo <= x <= hi`` (both ends inclusive) as an equi-join on blocks.

    A range is entered in the one or two aligned power-of-two blocks at least as wide as
    itself, whatever its width.  Each distinct ``x`` looks up its block once for each block
    size in use (64 at most), and the exact test runs on the candidates there, so wide and
    narrow, nested and overlapping ranges take the same path.  ``how`` is 'inner' or 'left';
    a left join gives a point with no range exactly one row padded with NULLs.
    Output columns: all point columns, then all range columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("range_join supports 'inner' and 'left'")
    width = F.expr(f"try_subtract(CAST(floor(`{hi}`) AS BIGINT), CAST(floor(`{lo}`) AS BIGINT))")
    rng = ranges.where(F.col(lo) <= F.col(hi)).select(
        F.struct(*ranges.columns).alias("_r"), F.coalesce(F.length(F.bin(width)), F.lit(63)).alias("_level"),
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
    )
    levels = sorted(r["_level"] for r in rng.select("_level").distinct().collect())
    blocks = rng.withColumn(
        "_block", F.explode(F.sequence(_block(F.col("_lo"), F.col("_level")), _block(F.col("_hi"), F.col("_level"))))
    )
    values = points.where(F.col(x).isNotNull()).select(F.col(x).alias("_x")).distinct()
    wanted = values.withColumn("_level", F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")))
    wanted = wanted.withColumn("_block", _block(F.col("_x"), F.col("_level")))
    found = wanted.join(blocks, ["_level", "_block"]).where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
    p, f = points.alias("_p"), found.select("_x", "_r").alias("_f")
    return p.join(f, F.col(f"_p.{x}") == F.col("_f._x"), how).select("_p.*", *[F.col(f"_f._r.{c}") for c in ranges.columns])


def floor_join(points: DataFrame, starts: DataFrame, x: str, start: str) -> DataFrame:
    """As-of join: each point takes the row of ``starts`` with the greatest ``start <= x``.

    Starts are numbered in order over many tasks and become intervals up to the next start,
    which :func:`range_join` looks up; the last start takes every point above it.  Points
    below the first start, or with NULL ``x``, get NULLs.  ``starts`` must have unique starts.
    """
    known = starts.where(F.col(start).isNotNull())
    last = known.agg(F.max(start)).first()[0]
    numbered = global_index(known, [start], index="_i")
    following = numbered.select((F.col("_i") - 1).alias("_i"), (F.col(start) - 1).alias("_end"))
    intervals = numbered.join(following, "_i", "left").select(
        *starts.columns, F.col(start).alias("_start"), F.coalesce("_end", start).alias("_end")
    )
    clipped = points.withColumn("_at", F.when(F.col(x).isNotNull(), F.least(x, F.lit(last).cast("long"))))
    out = range_join(clipped, intervals, "_at", "_start", "_end")
    return out.drop("_at", "_start", "_end")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str] | str, left_at: str, right_at: str,
              ties: Sequence[str] = (), pieces: int | None = None) -> DataFrame:
    """Each left row with the latest row of ``right`` that has its keys and ``right_at <= left_at``.

    Both sides are put in one order and the latest right row is carried forward, so no pair of rows
    is built and a key with a large share of the rows is spread over many tasks.  Of right rows at the same
    time the one with the greatest ``ties`` counts.  Left rows without a match, with a NULL key or a
    NULL time keep one row with NULLs.  Output: all left columns, then the right ones but the keys.
    """
    keys = _names(by)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides would be overwritten: {sorted(clash)}")
    known = F.lit(True)
    for k in [*keys, right_at]:
        known = known & F.col(k).isNotNull()
    key_cols = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    rows = right.where(known).select(*key_cols, F.col(right_at).alias("_at"), F.lit(0).alias("_side"), F.struct(*ties, F.lit(0)).alias("_tie"),
                                     F.struct(*right.columns).alias("_r"))
    asking = left.select(*key_cols, F.col(left_at).alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_l"))
    both = rows.unionByName(asking, allowMissingColumns=True)
    found = carry_forward(both, [c for c in both.columns if c.startswith("_k")], ["_at", "_side", "_tie"], "_r", "_found", pieces)
    return found.where(F.col("_side") == 1).select(
        *[F.col(f"_l.`{c}`") for c in left.columns], *[F.col(f"_found.`{c}`") for c in right.columns if c not in keys]
    )


def overlap_join(left: DataFrame, right: DataFrame, left_range: tuple[str, str], right_range: tuple[str, str],
                 how: str = "inner") -> DataFrame:
    """Pairs of ranges that share at least one number, both ends inclusive.

    Of two overlapping ranges one starts inside the other: the right one in the left, or the left one
    strictly later in the right.  These two cases exclude each other, so two point lookups with
    :func:`range_join` give each pair once, however wide, nested or repeated the ranges are.  Ranges that end
    before they start or have a NULL end are empty.  ``how`` is 'inner' or 'left'; a left join gives a left row
    without partner one row with NULLs.  Columns: ``left`` and ``right``, each a whole row as a struct.
    """
    if how not in ("inner", "left"):
        raise ValueError("overlap_join supports 'inner' and 'left'")
    (lo, hi), (other_lo, other_hi) = left_range, right_range
    l = left.select(F.struct(*left.columns).alias("left"), F.col(lo).alias("l_lo"), F.col(hi).alias("l_hi"))
    r = right.select(F.struct(*right.columns).alias("right"), F.col(other_lo).alias("r_lo"), F.col(other_hi).alias("r_hi"))
    held_l, held_r = l.where("l_lo <= l_hi"), r.where("r_lo <= r_hi")
    starts_inside = range_join(held_r, held_l, "r_lo", "l_lo", "l_hi", "inner")
    starts_later = range_join(held_l, held_r, "l_lo", "r_lo", "r_hi", "inner").where("l_lo > r_lo")
    pairs = starts_inside.select("left", "right").unionByName(starts_later.select("left", "right"))
    if how == "inner":
        return pairs
    alone = l.select("left").join(pairs.select(F.col("left").alias("paired")).distinct(), F.col("left").eqNullSafe(F.col("paired")), "left_anti")
    return pairs.unionByName(alone, allowMissingColumns=True)


def null_key_join(left: DataFrame, right: DataFrame, key: str, cache: bool = False) -> DataFrame:
    """Left join in which NULL-key rows skip the shuffle and come back padded with NULLs.

    Outer joins still shuffle NULL keys to one task; here they bypass the join.  The right
    side must not repeat a left column name other than ``key``.
    """
    clash = (set(left.columns) & set(right.columns)) - {key}
    if clash:
        raise ValueError(f"columns on both sides would be overwritten: {sorted(clash)}")
    base = left.persist() if cache else left
    keyed = base.where(F.col(key).isNotNull()).join(right, key, "left")
    nulls = base.where(F.col(key).isNull())
    return keyed.unionByName(nulls, allowMissingColumns=True).select(*keyed.columns)


def salted_join(skewed: DataFrame, other: DataFrame, keys: Sequence[str] | str, n: int,
                how: str = "inner", seed: int = 0) -> DataFrame:
    """Join that spreads each key of ``skewed`` over ``n`` salts.

    Rows of the skewed side get a salt from a hash of the whole row; the other side is
    replicated once per salt.  The result equals the plain join.  Only 'inner' and 'left'
    (skewed side on the left) are allowed, since replication would repeat unmatched
    rows of the other side.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left'")
    keys = _names(keys)
    s = skewed.withColumn("_salt", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in skewed.columns]), F.lit(n)))
    o = other.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    return s.join(o, keys + ["_salt"], how).drop("_salt")


def frequent_key_values(df: DataFrame, keys: Sequence[str] | str, min_share: float) -> DataFrame:
    """Exact heavy hitters: key values holding at least ``min_share`` of all rows.

    At most ``1 / min_share`` values can qualify, so the result is small by construction.
    """
    keys = _names(keys)
    total = df.count()
    frac = Fraction(min_share).limit_denominator(1_000_000)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") * frac.denominator >= F.lit(total * frac.numerator)).withColumn(
        "share", F.col("n_rows") / F.lit(max(total, 1))
    )


def hot_key_join(left: DataFrame, right: DataFrame, keys: Sequence[str] | str, min_share: float = 0.01,
                 how: str = "inner", salts: int | None = None) -> DataFrame:
    """Equi-join that handles hot keys apart from the rest.

    Keys holding at least ``min_share`` of the left rows are found exactly, and their rows
    are spread over ``salts`` tasks each (by default the session's shuffle partitions).  All
    other rows use an ordinary join.  The union equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("hot_key_join supports 'inner' and 'left'")
    keys = _names(keys)
    hot = frequent_key_values(left, keys, min_share).select(*keys)
    hot_b = F.broadcast(hot)  # at most 1 / min_share rows
    left_hot = left.join(hot_b, keys, "left_semi")
    left_cold = left.join(hot_b, keys, "left_anti")
    right_hot = right.join(hot_b, keys, "left_semi")
    salts = salts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_part = salted_join(left_hot, right_hot, keys, salts, how)
    cold_part = left_cold.join(right, keys, how)
    return hot_part.unionByName(cold_part)
