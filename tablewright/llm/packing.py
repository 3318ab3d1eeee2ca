"""Pack token streams into fixed-length training sequences, documents in their order.

Cuts fall where they hurt least: between documents for free, at sentence ends for a small
penalty, elsewhere for a larger one.  Dynamic programming finds the cuts with the least sum of
padding and penalties.  The cost of a sequence depends on its start only through one number, so
a monotone queue keeps the best start of the last ``length`` tokens and each cut costs constant time.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.inputs import documents, tokenizer_file
from tablewright.llm.tokens import encoder, slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Penalties in tokens of padding.
SENTENCE_CUT, WORD_CUT = 8, 32
#: Where sentences are long, a cut inside them is possible at every so many tokens.
GRID = 16


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int, exempt: list[int]) -> list[int]:
    """Indexes into ``places`` of the cheapest cuts, from the first place to the last.

    ``places`` rise, with gaps of at most ``length``.  A sequence is padded to ``length`` unless
    its size is in ``exempt``.
    """
    at, cost = places.tolist(), penalties.tolist()
    whole: dict[int, list[int]] = {}
    for size in exempt:
        found = np.searchsorted(places, places - size)
        ends = np.flatnonzero((places >= places[0] + size) & (places[found] == places - size))
        for end, start in zip(ends.tolist(), found[ends].tolist()):
            whole.setdefault(end, []).append(start)
    best, come = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], 0)])  # (cost + place, index), rising
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, start = queue[0]
        least += length - here
        for j in whole.get(i, ()):
            if best[j] < least:
                least, start = best[j], j
        best[i] = total = least + cost[i]
        come[i] = start
        total += here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(come[cuts[-1]])
    return cuts[::-1]


def cut_places(edges: np.ndarray, stops: np.ndarray, ending: bool, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts and their penalties; ``ending`` allows any place in the last sequences."""
    total = int(edges[-1])
    known = np.union1d(edges, stops)
    gaps = np.flatnonzero(np.diff(known) > 2 * GRID)
    inside = [np.arange(known[g] + GRID, known[g + 1], GRID) for g in gaps]
    if ending:
        inside.append(np.arange(max(int(edges[0]), total - length), total))
    places = np.unique(np.concatenate([known, *inside]))
    penalties = np.full(len(places), WORD_CUT)
    penalties[np.searchsorted(places, stops)] = SENTENCE_CUT
    penalties[np.searchsorted(places, edges)] = 0
    return places, penalties


def pack_documents(
    df: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, with_ids: bool = False,
    doc_id: str = "doc_id", text: str = "text", tokens_at_once: int = 1 << 20, remembered_words: int = 500_000,
) -> DataFrame:
    """Pack every token of every document; return the pieces that the sequences consist of.

    Each partition is packed in its own row order, without a shuffle; a sequence never spans two.
    A row says which tokens of which document (``start``, ``length``) stand where (``sequence_id``,
    ``offset``), with their checksum and, if asked for, the ids themselves.  A sequence is to be
    padded to ``length`` unless it holds a power of two.  A null text is empty and still gives its
    ``end_id``; rows with one id are packed one by one; other columns are not read.  Smaller
    ``tokens_at_once`` and ``remembered_words`` take less of a worker's memory and more time.
    """
    schema = PIECES + ", ids array<int>" * with_ids
    exempt = [1 << k for k in range(length.bit_length() - 1)]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, remembered_words)
        vocabulary = encode.tokenizer.get_vocab()
        ends_sentence = np.zeros(max([end_id, *vocabulary.values()]) + 1, bool)
        ends_sentence[[i for t, i in vocabulary.items() if re.fullmatch(r"[^\w\s]*[.!?][^\w\s]*(</w>)?", t)]] = True
        number = TaskContext.get().partitionId() << 40
        # Tokens not yet packed; for each of their documents its id, size and the place where it begins.
        ids, names, sizes, begins = np.zeros(0, np.uint32), [], [], []

        def pack(ending: bool) -> pa.RecordBatch:
            nonlocal ids, names, sizes, begins, number
            first = np.array(begins, np.int64)
            edges = np.concatenate([[0], first[1:], [len(ids)]])
            stops = np.flatnonzero(ends_sentence[ids[:-1]]) + 1
            places, penalties = cut_places(edges, stops, ending, length)
            cuts = places[best_cuts(places, penalties, length, exempt if ending else exempt[-3:])]
            if not ending:  # what follows may make another end of the last sequence better
                cuts = cuts[:-1]
            starts = np.union1d(cuts, edges[edges <= cuts[-1]])
            starts, ends = starts[:-1], starts[1:]
            doc = np.searchsorted(edges, starts, side="right") - 1
            sequence = np.searchsorted(cuts, starts, side="right") - 1
            raw = ids.astype("<u4")
            columns = [
                pa.array([names[d] for d in doc.tolist()], pa.int64()),
                pa.array(starts - first[doc]), pa.array(ends - starts),
                pa.array([zlib.crc32(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
                pa.array(np.array(sizes, np.int64)[doc]), pa.array(number + sequence), pa.array(starts - cuts[sequence]),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, cuts[-1]), pa.int32()), pa.array(raw.view("<i4"))))
            number += len(cuts) - 1
            rest = int(cuts[-1])
            keep = int(np.searchsorted(edges, rest, side="right")) - 1
            ids, names, sizes, begins = ids[rest:], names[keep:], sizes[keep:], (first[keep:] - rest).tolist()
            return pa.record_batch(columns, names=[c.split()[0] for c in schema.split(", ")])

        for batch in batches:
            for rows in slices(batch, "text", 4 * tokens_at_once):
                new, starts = encode.encode(rows.column("text"))
                new = np.insert(new, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                begins += (starts[:-1] + len(ids)).tolist()
                sizes += np.diff(starts).tolist()
                names += rows.column("doc_id").to_pylist()
                ids = np.concatenate([ids, new])
                if len(ids) >= tokens_at_once:
                    yield pack(False)
        if len(ids):
            yield pack(True)

    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(pieces, schema)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file())
