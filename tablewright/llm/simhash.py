"""Near-duplicate documents by SimHash, found by meeting in the middle.

A fingerprint has 64 bits, and texts are linked if theirs differ in three or fewer.  Of three
differing bits, one at least lies in one of four blocks of 16; leave that block out and two differ
at most.  So every fingerprint emits, for each block left out, all variants within half of that
distance, one bit, and two linked fingerprints meet in a variant.  196 variants do what 2,081 of the
whole fingerprint would.  What meets is checked by its real distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.inputs import documents
from tablewright.tables import stored

DISTANCE = 3
BLOCKS = [np.uint64(0xFFFF << shift) for shift in (0, 16, 32, 48)]
BITS = [np.uint64(1 << bit) for bit in range(64)]
#: For each block left out: no change, and each single bit outside it.
CHANGES = [np.array([0, *(b for b in BITS if not b & block)], np.uint64) for block in BLOCKS]
#: Up to this many fingerprints that meet are compared pair by pair.
FEW = 6


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's overlapping word runs; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text", **also: str) -> DataFrame:
    """doc_id and its text's fingerprint as a signed long; a null text counts as empty.

    ``also`` names further columns of whole numbers to take along, each by its new name.
    """
    names = ["doc_id", *also]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.record_batch([*map(batch.column, names), pa.array(prints.view(np.int64))], names=[*names, "fingerprint"])

    numbers = [F.col(old).cast("long").alias(new) for new, old in zip(names, [doc_id, *also.values()])]
    docs = df.select(*numbers, F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(hashed, ", ".join(f"{name} long" for name in [*names, "fingerprint"]))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for at in range(0, len(prints), 2000):
            some = prints[at : at + 2000]
            for block, changes in zip(BLOCKS, CHANGES):
                keys = ((some & ~block)[:, None] ^ changes).ravel()
                owners = np.repeat(some, len(changes))
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))], names=["variant", "fingerprint"])


def _tree(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected, one for each fingerprint at most.

    Each fingerprint is compared only with those not reached yet, so a dense group takes few steps.
    """
    left = prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= distance
            reached, left = left[near], left[~near]
            if len(reached):
                yield np.full(len(reached), here), reached
                queue += list(reached)


def _links(distance: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def meet(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            of = np.repeat(sizes, sizes)
            found = [(prints[:0], prints[:0])]
            few = (of > 1) & (of <= FEW)
            k, p = keys[few], prints[few]
            for step in range(1, FEW):
                close = np.flatnonzero((k[step:] == k[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= distance))
                found.append((p[close], p[close + step]))
            for run in np.flatnonzero(sizes > FEW).tolist():
                found += _tree(prints[starts[run] : starts[run] + sizes[run]], distance)
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("variant").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:  # the last variant may go on in the next batch
                yield meet(keys[:last], prints[:last])
                keys, prints = keys[last:], prints[last:]
        if len(keys):
            yield meet(keys, prints)

    return linked


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``distance`` (up to 3) bits apart.

    Fingerprints that meet in one variant form a group of at most 49 * 2 ** 16.  A small group gives
    all its links, a larger one just enough to connect what its links connect.
    """
    if not 0 <= distance <= DISTANCE:
        raise ValueError("distance must be from 0 to 3")
    variants = prints.select("fingerprint").mapInArrow(_variants, "variant long, fingerprint long")
    met = variants.repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(_links(distance), "a long, b long").filter("a <> b").distinct()


def _with_least(prints: DataFrame, order: Column, distance: int) -> DataFrame:
    """The rows of stored fingerprints with ``least``, the smallest ``order`` in their component."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    roots = connected_components(near_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first").alias("least"))
    return prints.join(known.join(smallest, "root").select("fingerprint", "least"), "fingerprint")


def near_duplicates(df: DataFrame, distance: int = DISTANCE, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id of every row.

    Documents are in one component if a chain of links joins them; its id is their smallest
    doc_id.  Texts without words share fingerprint 0.  Copies are one fingerprint, so large groups
    of them cost no more than one row each.  Other columns are not read.
    """
    prints = stored(with_fingerprints(df, shingle, doc_id, text), "fingerprints")
    return _with_least(prints, F.col("doc_id"), distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def drop_near_duplicates(df: DataFrame, distance: int = DISTANCE, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Of each component only one row, that with the smallest id; columns stay as they are.

    Every row is judged by its own text, also where rows share an id or have none.  The rows are
    stored with a key first, so that the key of a row is the same whenever it is read.
    """
    key = "row"
    while key.lower() in map(str.lower, df.columns):
        key += "_"
    rows = stored(df.withColumn(key, F.monotonically_increasing_id()), "rows")
    prints = stored(with_fingerprints(rows, shingle, doc_id, text, row=key), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    gone = _with_least(prints, order, distance).filter("row <> least.row").select(F.col("row").alias(key))
    return rows.join(gone, key, "left_anti").select(*df.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents."""
    return near_duplicates(documents(spark, data_dir))
