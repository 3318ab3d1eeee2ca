"""All levels of a parent-child relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.tables import stored


def all_ancestors(links: DataFrame, child: str, parent: str) -> DataFrame:
    """Every pair ``node, ancestor`` that a chain of links joins, each once.

    Known paths are put end to end, so their length doubles in each round and the number of rounds grows with
    the logarithm of the deepest level.  Circles are allowed; a node in one is also listed as its own ancestor.
    Links with a NULL end are ignored.  The result has as many rows as there are pairs.
    """
    known = links.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
    pairs = stored(known.select(F.col(child).alias("node"), F.col(parent).alias("ancestor")).distinct(), "ancestors")
    n, before = pairs.count(), -1
    while n != before:
        onward = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("further"))
        longer = pairs.join(onward, "ancestor").select("node", F.col("further").alias("ancestor"))
        pairs = stored(pairs.unionByName(longer).distinct(), "ancestors")
        n, before = pairs.count(), n
    return pairs
