"""Compress vectors to one byte for each of their parts, with exact whole-number codebooks.

Components become whole numbers.  A block of vectors keeps, for each dimension, a dictionary of the
different numbers there and every vector's code in it.  The squared differences of the dictionary's
numbers to all codebook entries are then worked out once a round, and the distance of a part is
a few lookups and additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.tables import read_table, stored

SCALE = 4096
#: Larger whole numbers count as this one, so that distances stay exact in 64 bits.
LARGEST = 1 << 27
#: Components in one block of vectors.
BLOCK = 1 << 22


def _encoded(size: int):
    """Turn rows into blocks: their other columns as one list, codes and dictionaries as bytes."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
        found = [np.unique(column, return_inverse=True) for column in whole.T]
        codes = np.stack([at for _, at in found]).astype(np.uint32)
        others = pa.ListArray.from_arrays([0, len(rows)], rows.column("row").combine_chunks())
        sizes = pa.array([[len(v) for v, _ in found]], pa.list_(pa.int32()))
        numbers = np.concatenate([v for v, _ in found]).astype(np.int32)
        return pa.record_batch([others, pa.array([codes.tobytes()]), sizes, pa.array([numbers.tobytes()])], names=["rows", "codes", "sizes", "numbers"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once, held = max(1, BLOCK // size), []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= at_once:
                rows = pa.Table.from_batches(held)
                yield block(rows.slice(0, at_once))
                held = rows.slice(at_once).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return encoded


def _nearest(batch: pa.RecordBatch, row: int, books: np.ndarray) -> Iterator[tuple[int, list, list, np.ndarray, np.ndarray]]:
    """For each part: its dictionaries, the codes in them, the nearest entry and the distance to it."""
    parts, _, width = books.shape
    sizes = batch.column("sizes")[row].as_py()
    codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint32).reshape(len(sizes), -1)
    numbers = np.frombuffer(batch.column("numbers")[row].as_buffer(), np.int32).astype(np.int64)
    dictionaries = np.split(numbers, np.cumsum(sizes)[:-1])
    for part in range(parts):
        own, at = dictionaries[part * width : (part + 1) * width], codes[part * width : (part + 1) * width]
        distance = np.zeros((codes.shape[1], books.shape[1]), np.int64)
        for d in range(width):
            squares = (own[d][:, None] - books[part, :, d]) ** 2
            distance += squares[at[d]]
        best = distance.argmin(axis=1)
        yield part, own, at, best, distance[np.arange(len(best)), best]


def _next_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every used entry becomes the floored mean of its parts; sums are exact however many there are."""
    _, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                out = []
                for part, own, at, best, _ in _nearest(batch, row, books):
                    n = np.bincount(best, minlength=entries)
                    for d in range(width):
                        # How often each number of the dictionary meets each entry, times the number.
                        met = np.bincount(best * len(own[d]) + at[d], minlength=entries * len(own[d]))
                        total = met.reshape(entries, -1) @ own[d]
                        out += [(part, e, d, int(total[e]), int(n[e])) for e in range(entries) if n[e]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["part", "entry", "d", "total", "n"])

    met = blocks.mapInArrow(sums, "part long, entry long, d long, total long, n long")
    totals = met.groupBy("part", "entry", "d").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    books = books.copy()
    for part, entry, d, total, n in totals.collect():  # one row for each number in the codebooks
        books[part, entry, d] = int(total) // n
    return books


def compress_vectors(
    df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, vec_id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """The rows with ``code`` and ``error`` in place of their vector, and the codebooks (part, entry, position).

    A component x is taken as floor(4096 * x), in 64 bits up to 32768 either way and cut there beyond.  Each
    part's codebook starts as that part of the ``entries`` smallest ids' vectors (fewer if there are fewer) and is
    refined in ``rounds`` rounds.  A part goes to its nearest entry, the first of equally near ones.  Rows whose
    vector is null, empty or holds null or non-finite components are left out; so are those whose vector is not as
    long as that of the smallest id.  Rows with equal or null ids stay apart.  A length that ``parts``
    doesn't divide is an error.  Without any vectors there are no rows and no codebooks.  Other columns stay, but
    for earlier ones called ``code`` or ``error``.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    others = [f for f in df.schema if f.name not in (vector, "code", "error")]
    rows = df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    first = rows.select(F.col(vec_id).alias("id"), numbers.alias("v")).orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    if not first:
        schema = T.StructType(others).add("code", "string").add("error", "long")
        return df.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].v)
    if size % parts:
        raise ValueError(f"{parts} parts do not divide vectors of {size} components")
    same = rows.filter(F.size(vector) == size)
    if any(len(r.v) != size for r in first):
        least = same.select(F.col(vec_id).alias("id"), numbers.alias("v"))
        first = least.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    start = np.clip(np.floor(np.array([r.v for r in first]) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    books = np.ascontiguousarray(start.reshape(len(first), parts, -1).transpose(1, 0, 2))

    row = T.StructType(others)
    schema = T.StructType().add("rows", T.ArrayType(row)).add("codes", "binary").add("sizes", T.ArrayType(T.IntegerType())).add("numbers", "binary")
    vectors = same.select(F.struct(*row.names).alias("row"), numbers.alias("vector"))
    blocks = stored(vectors.mapInArrow(_encoded(size), schema), "vector-blocks")
    for _ in range(rounds):
        books = _next_books(blocks, books)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                chosen = list(_nearest(batch, at, books))
                codes = np.stack([best for *_, best, _ in chosen], axis=1).astype(np.uint8)
                text = codes.tobytes().hex()
                code = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                error = sum(far for *_, far in chosen)
                yield pa.record_batch([batch.column("rows").slice(at, 1).flatten(), pa.array(code), pa.array(error)], names=["row", "code", "error"])

    coded = blocks.mapInArrow(assigned, T.StructType().add("row", row).add("code", "string").add("error", "long"))
    return coded.select("row.*", "code", "error"), books


def books_sha256(books: np.ndarray) -> str:
    """Digest of all numbers of the codebooks in order of part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and those of their label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = coded.alias("c").join(labels.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books_sha256(books)).alias("codebooks_sha256"))
