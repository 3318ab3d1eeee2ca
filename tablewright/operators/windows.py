"""Window functions with the frame always stated.

Spark's default frame with an ORDER BY is RANGE UNBOUNDED PRECEDING .. CURRENT ROW, so
tied rows share a running total; these helpers make the choice explicit.  Windows here
put one group in one task: use them for bounded groups (a ticker's days, a
conversation's turns) and ``tablewright.operators.ordering`` for groups that can be huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def spec(by: Sequence[str] | str | None, order: Sequence[Column | str] | None = None) -> WindowSpec:
    keys = [by] if isinstance(by, str) else list(by or [])
    w = Window.partitionBy(*keys)
    return w.orderBy(*order) if order else w


def ranks(df: DataFrame, by, order: Sequence[Column | str]) -> DataFrame:
    """``row_number``, ``rank`` (gaps) and ``dense_rank`` (no gaps) within each group."""
    w = spec(by, order)
    return df.withColumns({
        "row_number": F.row_number().over(w), "rank": F.rank().over(w), "dense_rank": F.dense_rank().over(w),
    })


def neighbours(df: DataFrame, col: str, by, order: Sequence[Column | str], n: int = 1) -> DataFrame:
    """Value ``n`` rows back (``lag``) and ahead (``lead``); NULL past the edges."""
    w = spec(by, order)
    return df.withColumns({f"lag_{col}": F.lag(col, n).over(w), f"lead_{col}": F.lead(col, n).over(w)})


def partition_total(df: DataFrame, agg: Column, by, out: str = "partition_total") -> DataFrame:
    """A whole-group aggregate on every row (explicit unbounded frame, no order)."""
    w = spec(by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(out, agg.over(w))


def running_total(df: DataFrame, col: str, by, order: Sequence[Column | str], frame: str = "rows",
                  out: str = "running_total") -> DataFrame:
    """Cumulative sum; ``frame='range'`` lets tied rows share a total, ``'rows'`` does not."""
    w = spec(by, order)
    w = (w.rangeBetween if frame == "range" else w.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))


def first_value(df: DataFrame, col: str, by, order: Sequence[Column | str], tiebreak: str | None = None,
                out: str = "first_value") -> DataFrame:
    """The group's first value on each row; ``tiebreak`` makes equal orders deterministic."""
    full = list(order) + ([F.col(tiebreak)] if tiebreak else [])
    w = spec(by, full).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(out, F.first(col).over(w))


def moving_aggregate(df: DataFrame, agg: Column, n: int, by, order: Sequence[Column | str],
                     out: str = "moving") -> DataFrame:
    """Aggregate over this row and the ``n - 1`` before it (shorter at the start)."""
    w = spec(by, order).rowsBetween(-(n - 1), Window.currentRow)
    return df.withColumn(out, agg.over(w))
