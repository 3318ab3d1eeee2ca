"""Frequent phrases whose words keep company, mined shard by shard and then counted exactly.

A phrase that occurs ``least`` times in a corpus of four shards occurs at least a fourth of that in
one of them.  So every shard is first mined completely at that lower support, one phrase length after
the other, as a frequent phrase has frequent parts.  What is frequent in a shard, and can be frequent in
all of them together, is marked in a bitmap of fixed size.  A last reading counts the marked phrases of all
texts exactly, by their words.  A false mark costs a count, never a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.tables import read_table, stored

#: Letters A-Z become a-z, a tab a space, and all that parts pieces a full stop, which no word holds.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else 32 if c == 9 else 46 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256)
)
SHARDS = 4
#: Mining counts hashes of this many values; the bitmap has 16 MB, whatever the corpus.
HASHES, PLACES = 1 << 40, 1 << 27
#: Phrases that a task holds before it sends their counts.
HELD = 1 << 21
CHUNK = 1 << 21
NGRAM_HASH = np.uint64(0x9E3779B97F4A7C15)


def _chunks(texts: Iterable[bytes]) -> Iterator[bytes]:
    """All texts with their pieces parted by full stops, about CHUNK bytes at a time.

    A long text is cut where a piece ends, so no phrase is lost.
    """
    held, size = [], 0
    for text in texts:
        text, at = text.translate(FOLD), 0
        while len(text) - at > CHUNK and (end := text.find(b".", at + CHUNK)) >= 0:
            yield text[at:end]
            at = end
        held.append(text[at:])
        size += len(text) - at
        if size >= CHUNK:
            yield b".".join(held)
            held, size = [], 0
    if held:
        yield b".".join(held)


class _Phrases:
    """The words of a chunk and, for each phrase length, which phrase starts at which word."""

    def __init__(self, chunk: bytes, lang: str):
        self.words = chunk.replace(b".", b" . ").split()
        ids: dict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        ids[b"."] = 0
        self.ids = np.fromiter(map(ids.__getitem__, self.words), np.int64, len(self.words))
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in ids), np.uint64, len(ids))
        self.n_words = int(np.count_nonzero(self.ids))

    def by_length(self, longest: int, marked: np.ndarray, known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Length, starts, exact numbers within the chunk, and hashes that are the same everywhere.

        Of the first ``known`` lengths only marked phrases are given, and of each longer one
        only those whose parts were.
        """
        starts, of = np.flatnonzero(self.ids), len(self.hashes)
        codes, hashes = self.ids[starts], self.hashes[self.ids[starts]]
        for length in range(1, longest + 1):
            mixed = (hashes ^ hashes >> np.uint64(31)) % np.uint64(HASHES)
            if length <= known:
                at = mixed % np.uint64(PLACES)
                here = marked[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
                starts, codes, hashes, mixed = starts[here], codes[here], hashes[here], mixed[here]
            yield length, starts, codes, mixed
            given = np.zeros(len(self.ids) + 1, bool)
            given[starts] = True
            going = given[starts + 1]
            starts, codes, hashes = starts[going], codes[going], hashes[going]
            following = self.ids[starts + length]
            if len(codes) and int(codes.max()) >= (1 << 62) // of:
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * of + following
            hashes = (hashes ^ hashes >> np.uint64(29)) * NGRAM_HASH + self.hashes[following]


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Phrases]]:
    """Every chunk of the texts of each language."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            texts = batch.column("text").filter(pc.equal(langs, lang)).cast(pa.binary())
            for chunk in _chunks(text.as_py() for text in texts):
                yield lang, _Phrases(chunk, lang)


def _frequent_in_a_shard(texts: DataFrame, length: int, least: int, marks: Broadcast) -> Iterator[tuple[int, bytes]]:
    """Blocks of the bitmap for phrases of one length; the tasks that read the texts make up the shards.

    Counts from ``least`` on are all the same here, so a hash and its count share one number.  Numbers with
    equal upper halves travel together, as one row with a list of their lower 32 bits.
    """
    width = least.bit_length()

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes = np.concatenate(held).view(np.int64)
            held.clear()
            hashes.sort()
            ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], len(hashes) > 0))
            mined = (hashes[ends] << width) + np.minimum(np.diff(ends, prepend=-1), least)
            upper, starts = np.unique(mined >> 32, return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(mined)), pa.int32()), pa.array(mined.astype(np.int32)))
            return pa.record_batch([pa.array(np.full(len(upper), shard, np.int32)), pa.array(upper, pa.int32()), lists], names=["shard", "upper", "mined"])

        for _, phrases in _chunked(batches):
            *_, (*_, hashes) = phrases.by_length(length, np.frombuffer(marks.value, np.uint8), length - 1)
            held.append(hashes)
            if sum(map(len, held)) >= HELD:
                yield counted()
        if held:
            yield counted()

    mined = texts.mapInArrow(mine, "shard int, upper int, mined array<int>").repartition("upper").select("shard", "upper", F.explode("mined").alias("mined"))
    lower, n = F.shiftrightunsigned("mined", width).alias("lower"), F.col("mined").bitwiseAND(F.lit((1 << width) - 1))
    in_shard = mined.groupBy("upper", lower, "shard").agg(F.sum(n).alias("n"))
    frequent = in_shard.groupBy("upper", "lower").agg(F.max("n").alias("most"), F.sum("n").alias("n")).filter(f"most >= {-(-least // SHARDS)} and n >= {least}")
    hashes = F.shiftleft(F.col("upper").cast("long"), 32 - width) + F.col("lower")
    places = frequent.select((hashes % PLACES + 1).alias("place"))  # Spark counts them from 1
    blocks = places.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    return ((r.block - 1, r.bits) for r in blocks.collect())  # at most 4,096 blocks of 4 KB


def _candidates(texts: DataFrame, longest: int, least: int) -> Broadcast:
    """Bitmap of all phrases that are frequent in a shard."""
    bitmap, spark = np.zeros((PLACES >> 15, 1 << 12), np.uint8), texts.sparkSession
    marks = spark.sparkContext.broadcast(bitmap.tobytes())
    for length in range(1, longest + 1):
        for block, bits in _frequent_in_a_shard(texts, length, least, marks):
            bitmap[block] |= np.frombuffer(bits, np.uint8)
        marks.unpersist()
        marks = spark.sparkContext.broadcast(bitmap.tobytes())
    return marks


def frequent_phrases(
    df: DataFrame, longest: int = 3, least: int = 10, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """lang, phrase, words, n: all phrases of up to ``longest`` words that occur ``least`` times in their language.

    The phrase '' of no words holds the number of all words.  Texts are split at ``.,;:!?`` and line ends;
    phrases stay inside these pieces, overlapping places count, and so does every copy of a text.
    A-Z count as a-z.  Null texts have no words; rows without a language have the language ``und``.
    """
    if not 1 <= least <= 1_000_000:  # counts up to it share a 64-bit number with a hash
        raise ValueError("least must be from 1 to 1,000,000")
    texts = df.select(
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
    )
    marks = _candidates(texts, longest, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(marks.value, np.uint8)
        for lang, phrases in _chunked(batches):
            found, counts = [b""], [phrases.n_words]
            for length, starts, codes, _ in phrases.by_length(longest, marked, longest):
                _, first, n = np.unique(codes, return_index=True, return_counts=True)
                at = starts[first].tolist()
                found += [b" ".join(phrases.words[a : a + length]) for a in at]
                counts += n.tolist()
            columns = [pa.array([lang] * len(found)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, names=["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long")
    totals = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == ""))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return totals.select("lang", "phrase", words.alias("words"), "n")


def collocations(
    df: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two or more words in each language by how much more often than apart their parts meet.

    A phrase with count a, cut into parts with counts l and r, scores floor(1000000 * a * a / (l * r)); its
    lowest-scoring cut counts, the leftmost of equal ones.  A phrase goes if a longer one of at least
    ``inside_percent`` of its count holds it.  Ties in score go by count, then by the phrase itself.  Returns lang, rank,
    phrase, a, l, r, n (all words of the language), score; an empty table gives no rows.
    """
    counts = stored(frequent_phrases(df, longest, least, text, lang), "phrases")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counts.filter("words > 0").select("lang", F.col("phrase").alias("part"), "n")

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))"
    )
    held = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    holders = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent)
    kept = phrases.join(holders, ["lang", "phrase"], "left").filter(alone)

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS left", "substring_index(phrase, ' ', k - words) AS right"
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "n": name}), ["lang", side]).drop(side)
    score = F.expr(
        "CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"
    )
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    words = counts.filter("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set phrases of each language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents", "text", "lang"))
