"""Toxic texts, told apart by a classifier that saw confirmed toxic examples and unlabelled text only.

Unlabelled text holds toxic documents too, so it can't serve as the other class as it is.  The
non-negative risk of positive and unlabelled learning takes their share out: the loss of the unlabelled
texts as harmless, less what the toxic ones among them add to it, which the confirmed examples and
the share of toxic text (the class prior) tell.  Where that difference falls below zero the model
overfits, and the step goes the other way.

A text is seen as the shares of its words that begin with certain letters or are certain words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.inputs import documents
from tablewright.tables import read_table, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Shares are taken of this many words more than there are, so that a word or two prove little.
MORE_WORDS = 50
#: Words whose weight a task remembers.
REMEMBERED = 200_000


class Model(NamedTuple):
    """Weights of word beginnings and whole words (ending in ``$``), and the score without any."""

    weights: dict[str, float]
    bias: float


def _signs(word: str) -> list[str]:
    """What a word is known by: its beginnings of 3 to 7 letters and itself."""
    return [word[:n] for n in range(3, min(len(word), 8))] + [word + "$"]


def _words(text: str | None) -> Counter[str]:
    return Counter(map(re.Match.group, WORD.finditer((text or "").lower())))


def _typical_signs(examples: DataFrame, least: int, most: int) -> list[str]:
    """Signs in at least ``least`` toxic examples and half as often again there as in other text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic].update({sign for word in _words(text.as_py()) for sign in _signs(word)})
            signs = list(seen[True].keys() | seen[False].keys())
            columns = [pa.array(signs, pa.string()), *(pa.array([seen[kind][s] for s in signs], pa.int64()) for kind in (True, False))]
            yield pa.record_batch(columns, names=["sign", "toxic", "other"])

    sums = examples.mapInArrow(count, "sign string, toxic long, other long").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    toxic, other = examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    typical = sums.filter((F.col("toxic") >= least) & (F.col("toxic") * (2.0 * max(other, 1)) > F.col("other") * (3.0 * max(toxic, 1))))
    return [r.sign for r in typical.orderBy(F.desc("toxic"), "sign").limit(most).collect()]


def _fit(toxic: tuple, other: tuple, size: int, prior: float, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with the logistic loss; rows come as (row, sign, share, number of rows)."""

    def scores(x: tuple) -> np.ndarray:
        return np.bincount(x[0], weights[x[1]] * x[2], minlength=x[3]) + bias

    def gradient(x: tuple, slopes: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(x[1], slopes[x[0]] * x[2], minlength=size), slopes.sum())

    weights, bias = np.zeros(size), math.log(prior / (1 - prior))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        t, u = scores(toxic), scores(other)
        p_t, p_u = 1 / (1 + np.exp(-np.clip(t, -40, 40))), 1 / (1 + np.exp(-np.clip(u, -40, 40)))
        harmless_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, t).mean()
        slope = gradient(other, p_u / len(u)) - gradient(toxic, prior * p_t / len(t))
        slope = slope + gradient(toxic, prior * (p_t - 1) / len(t)) if harmless_risk >= 0 else -slope
        slope[:-1] += decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def train(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, least: int | None = None, most_signs: int = 20_000, steps: int = 300,
    rate: float = 0.05, decay: float = 1e-4, text: str = "text",
) -> Model:
    """Fit the classifier; ``prior`` is the share of toxic texts among the unlabelled ones.

    Tasks count the words; the driver gets the shares of at most ``most_signs`` signs for each text, so pass
    samples of bounded size.  A sign must stand in ``least`` toxic examples (by default one in a hundred, 3 at least and 5
    from a hundred examples on).  Without toxic examples, or with a prior of 0, every text scores 0; with one of 1, every text scores 1.
    """
    each = [df.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.lit(kind).alias("toxic")) for df, kind in ((toxic, True), (unlabelled, False))]
    examples = stored(each[0].unionByName(each[1]), "toxicity-examples")
    n_toxic, n_other = examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not (n_toxic and n_other and 0 < prior < 1):
        return Model({}, math.inf if n_toxic and prior >= 1 else -math.inf)
    signs = _typical_signs(examples, least or max(3 if n_toxic < 100 else 5, n_toxic // 100), most_signs)
    place = {sign: i for i, sign in enumerate(signs)}

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = [], []
            for content in batch.column("text"):
                words, found = _words(content.as_py()), Counter()
                for word, n in words.items():
                    for sign in _signs(word):
                        if sign in place:
                            found[place[sign]] += n
                total = (words.total() + MORE_WORDS) / 100
                places.append(list(found))
                values.append([n / total for n in found.values()])
            yield pa.record_batch([batch.column("toxic"), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))], names=["toxic", "signs", "shares"])

    rows = examples.mapInArrow(shares, "toxic boolean, signs array<int>, shares array<double>").toArrow().combine_chunks()

    def sparse(kind: bool) -> tuple:
        some = rows.filter(pc.equal(rows.column("toxic"), kind)).combine_chunks()
        sizes = pc.list_value_length(some.column("signs")).to_numpy()
        flat = [np.asarray(pc.list_flatten(some.column(c))) for c in ("signs", "shares")]
        return np.repeat(np.arange(len(some)), sizes), *flat, len(some)

    weights, bias = _fit(sparse(True), sparse(False), len(signs), prior, steps, rate, decay)
    return Model({s: round(float(w), 6) for s, w in zip(signs, weights) if w}, bias)


class _Weights(dict):
    """The summed weight of each word met so far."""

    def __init__(self, model: Model):
        self.model = model.weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.model.get(sign, 0.0) for sign in _signs(word))
        return weight


def toxicity_scores(df: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score (the probability that the text is toxic, 0 to 1) and predicted (1 from 0.5 on).

    Whole texts count.  Null and empty texts get the score of a text without telling words.  Rows with one
    id are scored one by one; other columns are not read.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model)
        for batch in batches:
            scores = []
            for content in batch.column("text"):
                words = _words(content.as_py())
                total = math.fsum(n * weights[word] for word, n in words.items())
                z = model.bias + 100 * total / (words.total() + MORE_WORDS)
                scores.append(1 / (1 + math.exp(-min(max(z, -500.0), 500.0))) if math.isfinite(z) else float(z > 0))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = docs.select("doc_id").schema.add("score", "double")
    return docs.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """One document in five, whose label is kept for judging the classifier."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def sampled_examples(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_unlabelled: int = 6000) -> tuple[DataFrame, DataFrame, float]:
    """Toxic and unlabelled texts for training, and the share of toxic ones among judged documents.

    Both leave out the held-out documents.  Of each, those with the smallest hashes of their id are taken, up
    to the given numbers, so the choice does not depend on how the tables are stored.
    """
    judged = labels.filter(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = judged.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0

    def some(ids: DataFrame, most: int) -> DataFrame:
        chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")  # at most ``most`` ids

    return some(judged.filter("toxic = 1"), most_toxic), some(docs.filter(~held_out()), most_unlabelled), prior


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; the model never saw the labels of held-out ones."""
    docs = documents(spark, data_dir)
    model = train(*sampled_examples(docs, read_table(spark, data_dir, "labels", "doc_id", "toxic")))
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
