"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has one anchor: the place in it with the smallest hash.  Neighbouring
strings with one anchor form a segment, so equal strings lie in segments with equal anchors, and
nothing else needs comparing.

* Segments that are equal as a whole are counted, never gathered.
* Different segments around equal anchors are laid end to end and searched with a Burrows-Wheeler
  transform.  Breadth-first backward extension finds the common prefixes of neighbouring suffixes in
  the order of their length and stops at ``length``; what has no value by then is repeated.
* An anchor with more than MANY different segments, as around a passage that countless documents quote,
  would outgrow a task.  Its strings are spread by their hashes and counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.inputs import documents
from tablewright.llm.tokens import ragged, slices
from tablewright.tables import stored

#: Bytes that an anchor's hash covers.
GRAM = 24
#: Different segments around one anchor that are searched together.
MANY = 10_000
#: Bytes of segments in one Burrows-Wheeler transform.
AT_ONCE = 1 << 20


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number in the order of the bytes."""
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        wide = wide[:-step] << np.uint64(8 * step) | wide[step:]
    return wide[: len(data)]


def segments(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, start and size of every segment; ``edges`` part the texts in ``data``."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty.view(np.uint64), empty, empty
    words = _words(data)
    grams = len(data) - GRAM + 1
    hashes = words[:grams] * np.uint64(0x9E3779B97F4A7C15)
    for at, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[at : at + grams]
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(32)
    # The low bits hold the place, so the smallest value is the first of the smallest hashes.
    bits = np.uint64(max(1, (grams - 1).bit_length()))
    least = hashes >> bits << bits | np.arange(grams, dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(data) - length + 1], least[width - reach :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(anchor), bool)
    inside[ragged(edges[:-1], np.maximum(np.diff(edges) - length + 1, 0))] = True
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(new), np.flatnonzero(last)
    return hashes[anchor[starts]], starts, ends - starts + length


def _order(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Places in the order of their keys; sorting is much faster if key and place fit one number."""
    bits = len(keys).bit_length()
    if key_bits + bits > 64:
        return np.argsort(keys)
    packed = keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` sorted by the ``depth`` bytes or more that follow."""
    bits = len(data).bit_length()
    ranks = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint64)[data]
    width = int(ranks.max()).bit_length()
    known = (64 - bits) // width
    keys = np.zeros(len(data), np.uint64)
    for step in range(known):
        keys <<= np.uint64(width)
        keys[: max(0, len(data) - step)] |= ranks[step:]
    order = _order(keys, known * width)
    while True:
        sorted_keys = keys[order]
        ranks[order] = np.cumsum(np.concatenate([[0], sorted_keys[1:] != sorted_keys[:-1]]))
        if known >= depth or int(ranks[order[-1]]) == len(data) - 1:
            return order
        keys = ranks << np.uint64(bits)
        keys[:-known] |= ranks[known:] + np.uint64(1)
        order = _order(keys, 2 * bits)
        known *= 2


def repeated_places(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start elsewhere in ``data``.

    ``data`` ends with a byte that is in none of the strings to find.  An interval holds the suffixes
    that start with one string; putting a byte before the string gives the next intervals.  The first
    interval to end at a border between suffixes tells their common prefix: the string's length less one.
    """
    size = len(data)
    order = suffix_order(data, length)
    before = data[order - 1]
    # Bit planes of the transform with the number of ones before each place, the highest bit first.
    ones, zeros, column = [], [], before
    for bit in range(7, -1, -1):
        set_ = (column >> bit & 1).astype(bool)
        ones.append(np.concatenate([[0], np.cumsum(set_, dtype=np.int32)]))
        zeros.append(size - int(ones[-1][-1]))
        column = np.concatenate([column[~set_], column[set_]])
    firsts = np.concatenate([[0], np.cumsum(np.bincount(data, minlength=256))])
    open_ = np.ones(size + 1, bool)
    open_[[0, size]] = False
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        byte = np.zeros(len(low), np.int64)
        base = np.zeros(len(low), np.int64)
        for rank, zero in zip(ones, zeros):
            a, b, c = rank[low], rank[high], rank[base]
            has0, has1 = high - low > b - a, b > a
            byte = np.concatenate([byte[has0] << 1, byte[has1] << 1 | 1])
            base = np.concatenate([(base - c)[has0], (zero + c)[has1]])
            low, high = np.concatenate([(low - a)[has0], (zero + a)[has1]]), np.concatenate([(high - b)[has0], (zero + b)[has1]])
        # ``base`` is where the byte begins in the last plane, so the rest counts its occurrences.
        low, high = firsts[byte] + low - base, firsts[byte] + high - base
        new = open_[high]
        low, high = low[new], high[new]
        open_[high] = False
        if not len(low):
            break
    shared = np.zeros(size, bool)
    shared[order] = open_[:-1] | open_[1:]
    return shared


def _segments(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 4 << 20):
                text = rows.column("text").cast(pa.binary())
                edges = np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64))])
                raw = b"".join(text.to_pylist())
                anchors, starts, sizes = segments(np.frombuffer(raw, np.uint8), edges, length)
                owner = np.searchsorted(edges, starts, side="right") - 1
                content = np.fromiter((xxhash.xxh3_64_intdigest(raw[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())), np.uint64, len(starts))
                columns = (rows.column("doc").to_numpy()[owner], starts - edges[owner], sizes, anchors.view(np.int64), content.view(np.int64))
                yield pa.record_batch([pa.array(c) for c in columns], names=["doc", "start", "size", "anchor", "content"])

    return found


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments asked for in each text."""
    for batch in batches:
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "wanted"))):
            raw = text.encode()
            rows = [(w["anchor"], w["many"], doc, w["start"], raw[w["start"] : w["start"] + w["size"]]) for w in wanted]
            kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["anchor", "many", "doc", "start", "bytes"])


def _search(length: int):
    """Repeated spans among segments that come sorted by anchor, text and start; copies of a row count once."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(held: list[tuple]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(h[3] + b"\xff" for h in held), np.uint8)
            sizes = np.array([len(h[3]) for h in held])
            places = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
            valid = np.zeros(len(data) + 1, bool)
            valid[ragged(places, sizes - length + 1)] = True
            valid[:-1] &= repeated_places(data, length)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], valid])))
            first, last = edges[::2], edges[1::2]
            owner = np.searchsorted(places, first, side="right") - 1
            docs, starts = (np.array([h[i] for h in held], np.int64) for i in (1, 2))
            return pa.record_batch([pa.array(docs[owner]), pa.array(starts[owner] + first - places[owner]), pa.array(last - first + length - 1)], names=["doc", "start", "size"])

        held, total = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "start", "bytes"))):
                if held and row[:3] == held[-1][:3]:
                    continue
                if total >= AT_ONCE and row[0] != held[-1][0]:
                    yield search(held)
                    held, total = [], 0
                held.append(row)
                total += len(row[3])
        if held:
            yield search(held)

    return found


def _strings(length: int):
    """The hash of every string in each segment."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (xxhash.xxh3_64_intdigest(raw[i : i + length]) - (1 << 63), doc, start + i)
                for doc, start, raw in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "bytes")))
                for i in range(len(raw) - length + 1)
            ]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["string", "doc", "start"])

    return found


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc, start, size`` of spans that together cover every repeated string; they may overlap.

    ``docs`` has a key ``doc`` and a ``text`` that is never null.
    """
    every = stored(docs.mapInArrow(_segments(length), "doc long, start long, size long, anchor long, content long"), "segments")
    # Stored by itself, so that Spark can split an anchor with very many segments in the join.
    again = stored(every.groupBy("anchor").count().filter("count > 1").select("anchor"), "segments")
    known = stored(every.join(again, "anchor"), "segments")
    different = stored(
        known.groupBy("content").agg(F.count("*").alias("n"), F.min(F.struct("anchor", "doc", "start", "size")).alias("one")).select("content", "n", "one.*"),
        "segments",
    )
    whole = known.join(different.filter("n > 1").select("content"), "content").select("doc", "start", "size")
    around = different.groupBy("anchor").agg((F.count("*") > MANY).alias("many"), F.count("*").alias("k")).filter("k > 1").drop("k")
    wanted = different.join(around, "anchor").groupBy("doc").agg(F.collect_list(F.struct("anchor", "many", "start", "size")).alias("wanted"))
    texts = docs.join(wanted.hint("shuffle_hash"), "doc").select("doc", "text", "wanted")
    cut = stored(texts.mapInArrow(_cut_out, "anchor long, many boolean, doc long, start long, bytes binary"), "segments")
    few = cut.filter("not many").repartition("anchor").sortWithinPartitions("anchor", "doc", "start").mapInArrow(_search(length), "doc long, start long, size long")
    strings = stored(cut.filter("many").mapInArrow(_strings(length), "string long, doc long, start long"), "segments")
    twice = strings.groupBy("string").count().filter("count > 1").select("string")
    many = strings.join(twice, "string").select("doc", "start", F.lit(length).cast("long").alias("size"))
    return whole.unionByName(few).unionByName(many)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            raw, kept, at, removed, runs = text.encode(), [], 0, 0, 0
            for start, end in sorted((s["start"], s["start"] + s["size"]) for s in spans or ()):
                if start > at or not runs:
                    kept.append(raw[at:start])
                    at, runs = start, runs + 1
                removed += max(0, end - at)
                at = max(at, end)
            left = b"".join([*kept, raw[at:]])
            rows.append((doc, len(raw), removed, runs, hashlib.sha256(left).hexdigest(), left))
        kinds = (*[pa.int64()] * 4, pa.string(), pa.binary())
        if rows:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(df: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the bytes of strings of ``length`` bytes that also start elsewhere.

    "Elsewhere" is any other place in any text, the same one included; matches never cross texts.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and kept, the remaining
    UTF-8 bytes, which may part a character.  Null texts count as empty; repeated rows are repeats of
    each other; other columns are not read.
    """
    if length < GRAM:
        raise ValueError(f"length must be {GRAM} or more")
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    spans = repeated_spans(docs.select("doc", "text"), length).groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    joined = docs.join(spans.hint("shuffle_hash"), "doc", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that the corpus repeats."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
