"""Structs, arrays, maps, JSON and dates as column jobs.

Everything is a built-in expression: ``F.get`` and ``try_element_at`` return NULL where a
``[i]`` index or a map lookup would raise under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_struct(df: DataFrame, cols: Sequence[str], out: str = "packed") -> DataFrame:
    """Pack columns into one struct column (read back with ``out.field`` or ``getField``)."""
    return df.withColumn(out, F.struct(*cols))


def flatten_struct(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Lift a struct's fields to top-level columns (optionally prefixed)."""
    fields = df.schema[col].dataType.fieldNames()
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(f"{col}.{f}").alias(prefix + f) for f in fields])


def array_at(c: str | Column, i: int) -> Column:
    """0-based element, NULL when out of range."""
    return F.get(_c(c), i)


def flatten_array(c: str | Column) -> Column:
    """Remove one level of nesting from an array of arrays."""
    return F.flatten(_c(c))


def explode_array(df: DataFrame, col: str, out: str = "element", keep_empty: bool = False) -> DataFrame:
    """One row per element; NULL or empty arrays give no row unless ``keep_empty``."""
    e = F.explode_outer(col) if keep_empty else F.explode(col)
    return df.select(*[c for c in df.columns if c != col], e.alias(out))


def explode_maps(df: DataFrame, col: str) -> DataFrame:
    """Array of maps to one ``(key, value)`` row per entry."""
    maps = df.select(*[c for c in df.columns if c != col], F.explode(col).alias("_m"))
    return maps.select(*[c for c in maps.columns if c != "_m"], F.explode("_m").alias("key", "value"))


def map_from_columns(key: str | Column, value: str | Column, null_key: str = "unknown") -> Column:
    """A one-entry map; a NULL key is replaced first (map keys may not be NULL)."""
    return F.create_map(F.coalesce(_c(key).cast("string"), F.lit(null_key)), _c(value))


def map_lookup(m: str | Column, key) -> Column:
    """Value for ``key``; a missing key reads as NULL."""
    return F.try_element_at(_c(m), key if isinstance(key, Column) else F.lit(key))


def json_parse(c: str | Column, schema: str) -> Column:
    """JSON text to a typed struct; malformed text gives NULL fields."""
    return F.from_json(_c(c), schema, {"mode": "PERMISSIVE"})


def json_path(c: str | Column, path: str) -> Column:
    """String extraction by ``$.a``, ``$`` or ``$[0]``."""
    return F.get_json_object(_c(c), path)


def json_fields(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Several top-level fields, all as strings, in one parse."""
    return df.select("*", F.json_tuple(col, *names).alias(*names))


def json_serialize(cols: Sequence[str]) -> Column:
    """The named columns as one JSON object text (NULL fields omitted)."""
    return F.to_json(F.struct(*cols))


def parse_date_any(c: str | Column, formats: Sequence[str] = ("yyyy-MM-dd", "dd-MM-yyyy", "dd.MM.yyyy", "dd-MM-yy")) -> Column:
    """The first format that reads a real date; ``yy`` years fall in 2000-2099."""
    return F.coalesce(*[F.try_to_date(_c(c), f) for f in formats])


def date_parts(df: DataFrame, col: str) -> DataFrame:
    """Year, month and a ``yyyy-MM`` label."""
    d = F.col(col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "year_month": F.date_format(d, "yyyy-MM")})


def composite_key(cols: Sequence[str | Column], ts: str | Column | None = None, sep: str = ":") -> Column:
    """Ids, then year and day of year of ``ts``, joined by ``sep``; any NULL part gives NULL."""
    parts: list[Column] = []
    for c in cols:
        parts.append(_c(c).cast("string"))
    if ts is not None:
        parts += [F.year(_c(ts)).cast("string"), F.dayofyear(_c(ts)).cast("string")]
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(p)
    return F.concat(*out)


def regex_classify(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Label by the first matching ``(label, regex)`` rule; no match gives NULL."""
    expr = None
    for label, pattern in rules:
        cond = _c(c).rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 (ANSI division raises otherwise)."""
    return F.try_divide(_c(a).cast("double"), _c(b))
