"""Text quality by weak supervision: simple rules vote or abstain, their accuracies are estimated.

No labels are needed.  Each rule votes good, bad or nothing on a document.  Expectation
maximisation over the counts of vote patterns estimates how often each rule is right on good and
on bad documents, and the posterior probability of quality follows from these.  There are at most
``3 ** len(RULES)`` patterns, so only a small table of counts leaves the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.expressions import let
from tablewright.llm.inputs import documents
from tablewright.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: A word of letters as it stands in a sentence.
PLAIN = r"(?<!\S)\p{L}++[.,;:]?(?!\S)"
WINDOW = 8


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda at, i: F.coalesce(F.least(F.lit(WINDOW), F.get(starts, i + 1) - at), F.lit(WINDOW)))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeats(order: Column) -> Column:
        def twin(entry: Column, i: Column) -> Column:
            same = lambda k: F.coalesce(F.get(order, k)["hash"] == entry["hash"], F.lit(False))
            return same(i - 1) | same(i + 1)

        return let(F.sort_array(F.transform(F.filter(order, twin), lambda entry: entry["at"])), covered)

    def count(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(order, repeats))

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, count))


def measures(text: Column) -> Column:
    """Counts that the rules read, as one struct; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(
        let(F.array_remove(F.split(text, SPACES), ""), of_words).alias("words"),
        let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), of_lines).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2}")).cast("long").alias("n_capital_pairs"),
        F.regexp_count(text, F.lit(PLAIN)).cast("long").alias("n_plain_words"),
    )


def _share(count: str) -> Column:
    return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


#: Each rule's vote on the measures: 1 for good, -1 for bad, 0 to abstain.
RULES = {
    "prose": lambda: _vote(v := _share("n_plain_words"), v > 0.8, v < 0.6),
    "symbols": lambda: _vote(v := _share("n_symbols"), F.lit(False), v > 0.1),
    "capitals": lambda: _vote(v := _share("n_capital_pairs"), F.lit(False), v > 0.3),
    "repeated_words": lambda: _vote(v := _share("n_repeat_words"), F.lit(False), v > 0.2),
    "repeated_lines": lambda: _vote(v := F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), F.lit(False), v > 0.3),
    "variety": lambda: _vote(v := _share("n_distinct_words"), (v > 0.3) & (F.col("n_words") >= 20), v < 0.1),
    "length": lambda: _vote(v := F.col("n_words"), F.lit(False), v < 20),
}


def fit_rule_weights(votes: DataFrame, rounds: int = 100) -> tuple[float, dict[str, dict[int, float]]]:
    """Estimate the log odds of quality: of all documents, and what each vote of each rule adds.

    Documents count by vote pattern.  The first guess is the majority of votes.  A bad vote never
    speaks for quality and a good one never against it, which keeps the two classes from changing
    places.  Smoothing by one document of each kind covers votes that never occur, and empty tables.
    """
    names = list(RULES)
    patterns = [(tuple(row[:-1]), row[-1]) for row in votes.groupBy(*names).count().collect()]
    total = sum(n for _, n in patterns)
    odds = {pattern: 2.0 * sum(pattern) for pattern, _ in patterns}
    base, weights = 0.0, {name: dict.fromkeys((-1, 0, 1), 0.0) for name in names}
    for _ in range(rounds):
        good = {pattern: 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for pattern, x in odds.items()}
        right = sum(n * good[p] for p, n in patterns)
        base = math.log((right + 1) / (total - right + 1))
        for i, name in enumerate(names):
            for vote in (-1, 0, 1):
                if_good = (1 + sum(n * good[p] for p, n in patterns if p[i] == vote)) / (right + 3)
                if_bad = (1 + sum(n * (1 - good[p]) for p, n in patterns if p[i] == vote)) / (total - right + 3)
                weight = math.log(if_good / if_bad)
                weights[name][vote] = max(0.0, weight) if vote > 0 else min(0.0, weight) if vote < 0 else weight
        odds = {p: base + sum(weights[name][vote] for name, vote in zip(names, p)) for p in odds}
    return base, weights


def with_votes(df: DataFrame, text: str, carry: Column) -> DataFrame:
    """The carried column, the measures and every rule's vote."""
    measured = df.select(carry, measures(F.col(text)).alias("_m")).select(
        df.select(carry).columns[0], "_m.words.*", "_m.lines.*", "_m.n_symbols", "_m.n_capital_pairs", "_m.n_plain_words"
    )
    return measured.select("*", *[rule().alias(name) for name, rule in RULES.items()])


def _judged(voted: DataFrame) -> DataFrame:
    """Add base_failed, quality (the posterior probability) and kept."""
    base, weights = fit_rule_weights(voted)
    odds = F.lit(base)
    for name, of in weights.items():
        odds = odds + F.when(F.col(name) < 0, of[-1]).when(F.col(name) > 0, of[1]).otherwise(of[0])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = voted.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def quality_report(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, base_failed, quality and kept for every document.

    Texts of fewer than 20 words, or with over 30% of their words in repeated windows, always
    fail; null and empty texts are among them.  Rows with one id are judged one by one.
    """
    voted = stored(with_votes(df, text, F.col(doc_id).alias("doc_id")), "quality")
    return _judged(voted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", *RULES
    )


def keep_good_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is judged good, with their columns unchanged."""
    voted = stored(with_votes(df, text, F.struct("*").alias("row")), "quality")
    return _judged(voted).filter("kept").select("row.*")


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return quality_report(documents(spark, data_dir))
