"""Token ids in wavelet-matrix files: compact, and searchable without unpacking them all.

A wavelet matrix keeps one bit plane for each bit of an id.  Ranks on the planes answer what
stands at a position, how often an id occurs before a position, and where its occurrences are.

``write_token_shards`` sorts documents by id and writes them as shards, one compressed
``wavelet`` value for each shard in a Parquet folder, so that any file system Spark reaches
will do and a lost task is simply written again.  ``read_documents`` and
``find_token`` work from these files alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.inputs import documents, tokenizer_file
from tablewright.llm.tokens import encoder, slices
from tablewright.tables import run_folder

SHARD_SCHEMA = (
    "part int, shard int, first_token long, n_tokens long, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, wavelet binary"
)
#: Bits covered by one entry of a plane's rank table.
BLOCK = 512


class WaveletMatrix:
    """Bit planes of unsigned ids, the highest bit first; zeros of a plane come first in the next."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ranks = []
        for plane in planes:
            ones = np.bitwise_count(np.concatenate([plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8)]))
            self.ranks.append(np.concatenate([[0], np.cumsum(ones.reshape(-1, BLOCK // 8).sum(1, dtype=np.int64))]))
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in reversed(range(bits)):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        head = struct.pack("<4sQI", b"WVM1", self.size, len(self.planes))
        return head + zstandard.ZstdCompressor(level=1).compress(b"".join(p.tobytes() for p in self.planes))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, size, count = struct.unpack_from("<4sQI", data)
        if magic != b"WVM1":
            raise ValueError("not a wavelet matrix")
        raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[16:]), np.uint8)
        return cls(size, np.split(raw, count))

    def _ones_before(self, level: int, at: int) -> int:
        block = at // BLOCK
        plane = self.planes[level]
        whole = plane[block * BLOCK // 8 : at // 8]
        rest = int(plane[at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> at % 8 & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand after the last plane."""
        low, high = 0, min(end, self.size)
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        low, high = self._range(token, end)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """Every position of ``token``, in order: a select on each plane, from the last one up."""
        low, high = self._range(token, self.size)
        at = np.arange(low, high)
        for level in reversed(range(len(self.planes))):
            if not len(at):
                break
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - (self.zeros[level] if bit else 0))
        return at

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the n-th ones or zeros (from 0); unpacks only the blocks that hold them."""
        ranks = self.ranks[level]
        before = ranks if bit else np.arange(len(ranks)) * BLOCK - ranks
        block = np.searchsorted(before, nth, side="right") - 1
        out = np.empty(len(nth), np.int64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(nth)]])
        for a, b in zip(edges, edges[1:]):
            k = int(block[a])
            bits = np.unpackbits(self.planes[level][k * BLOCK // 8 : (k + 1) * BLOCK // 8], bitorder="little")
            out[a:b] = k * BLOCK + np.flatnonzero(bits == bit)[nth[a:b] - before[k]]
        return out

    def to_array(self) -> np.ndarray:
        """All ids in order, rebuilt plane by plane from the last."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            back = np.empty_like(ids)
            back[~ones] = ids[: self.zeros[level]]
            back[ones] = ids[self.zeros[level] :] | kind(1 << shift)
            ids = back
        return ids


def write_token_shards(
    df: DataFrame, path: str, tokenizer: str, end_id: int | None = 2, tokens_per_shard: int = 1 << 20,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Encode every text, write the ids in ascending document order to ``path``, return the files.

    Each document's ids are followed by ``end_id`` (None: by nothing).  A null text is empty; a
    null id comes first; documents with one id stay apart.  A shard closes once it holds
    ``tokens_per_shard`` ids, so it exceeds that by one document at most.  Other columns are
    not read.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        held, names, sizes = [], [], []
        first = count = number = 0

        def close() -> pa.RecordBatch:
            rows = [[part], [number], [first], [count], [names], [sizes], [WaveletMatrix.build(np.concatenate(held)).to_bytes()]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = [x.strip().split()[0] for x in SHARD_SCHEMA.split(",")]
            return pa.record_batch([pa.array(r, k) for r, k in zip(rows, kinds)], names=columns)

        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encode(rows.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, starts[1:], end_id)
                    starts = starts + np.arange(len(starts))
                docs = rows.column("doc_id").to_pylist()
                at = 0
                while at < len(docs):
                    upto = int(np.searchsorted(starts, starts[at] + tokens_per_shard - count))
                    upto = min(max(upto, at + 1), len(docs))
                    held.append(ids[starts[at] : starts[upto]])
                    names += docs[at:upto]
                    sizes += np.diff(starts[at : upto + 1]).tolist()
                    count += len(held[-1])
                    at = upto
                    if count >= tokens_per_shard:
                        yield close()
                        first, number = first + count, number + 1
                        held, names, sizes, count = [], [], [], 0
        if names:
            yield close()

    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)
    return df.sparkSession.read.schema(SHARD_SCHEMA).parquet(path)


def _with_offsets(rows: DataFrame, shards: DataFrame, column: str) -> DataFrame:
    """Add the ids of all earlier parts to ``column``; the broadcast side has a row for each writing task."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn(column, F.col(column) + F.col("before")).drop("part", "before")


def read_documents(shards: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row for each document: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    ``start`` counts the ids of all documents before it in the whole collection.
    """
    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, docs, sizes, data = (batch.column(c)[row].as_py() for c in ("part", "first_token", "doc_ids", "doc_lengths", "wavelet"))
                ids = WaveletMatrix.from_bytes(data).to_array().astype("<u4")
                edges = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
                columns = [pa.array(np.full(len(docs), part, np.int32)), pa.array(docs, pa.int64()), pa.array(first + edges[:-1]), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view("<i4"))))
                yield pa.record_batch(columns, names=[c.split()[0] for c in schema.split(", ")])

    rows = shards.select("part", "first_token", "doc_ids", "doc_lengths", "wavelet").mapInArrow(documents, schema)
    return _with_offsets(rows, shards, "start")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every place of one id: doc_id, and its position in the whole collection."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, docs, sizes, data = (batch.column(c)[row].as_py() for c in ("part", "first_token", "doc_ids", "doc_lengths", "wavelet"))
                at = WaveletMatrix.from_bytes(data).positions(token)
                owner = np.searchsorted(np.cumsum(np.array(sizes, np.int64)), at, side="right")
                yield pa.record_batch(
                    [pa.array(np.full(len(at), part, np.int32)), pa.array([docs[i] for i in owner], pa.int64()), pa.array(first + at)],
                    names=["part", "doc_id", "position"],
                )

    rows = shards.select("part", "first_token", "doc_ids", "doc_lengths", "wavelet").mapInArrow(places, "part int, doc_id long, position long")
    return _with_offsets(rows, shards, "position")


def token_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each document stands."""
    shards = write_token_shards(documents(spark, data_dir), run_folder(spark, "token-shards"), tokenizer_file())
    return read_documents(shards)
