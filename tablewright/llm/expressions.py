"""Column expressions for work inside one text, all of them Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,text:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, op: Callable[[Column, Column], Column], start: int, block: int = 64) -> Column:
    """Running totals of an array of whole numbers under ``op``, such as a sum or a maximum.

    Spark copies an array whenever something is appended, so totals are built block by block and
    then shifted by what the blocks before them give: a long array costs about ``block`` steps for each value.
    """
    empty = F.array().cast("array<int>")

    def totals(of: Column, first: Column) -> Column:
        append = lambda done, x: F.array_append(done, op(F.coalesce(F.get(done, F.size(done) - 1), first), x).cast("int"))
        return F.aggregate(of, empty, append)

    count = F.floor((F.size(values) + block - 1) / block).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty)
    inner = F.transform(starts, lambda k: totals(F.slice(values, k * block + 1, block), F.lit(start)))

    def shifted(blocks: Column) -> Column:
        through = totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)), F.lit(start))
        return let(through, lambda t: F.flatten(F.transform(blocks, lambda b, k: F.transform(b, lambda x: op(F.coalesce(F.get(t, k - 1), F.lit(start)), x).cast("int")))))

    return let(inner, shifted)


def regex_spans(text: Column, pattern: Column | str, measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches with their places, counted in characters or by ``measure``.

    The text between the matches gives the places: each match starts after all that precedes it.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def places(found: Column) -> Column:
        steps = F.transform(found["texts"], lambda t, i: (measure(found["gaps"][i]) + measure(t)).cast("int"))

        def span(ends: Column) -> Column:
            return F.transform(
                found["texts"],
                lambda t, i: F.struct((ends[i] - measure(t)).cast("int").alias("start"), ends[i].alias("end"), t.alias("text")),
            )

        return let(let(steps, lambda s: running(s, lambda a, b: a + b, 0)), span).cast(SPANS)

    return let(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("texts")), places)
