"""Find credentials in texts: fixed patterns, and strings that look random to a character model.

Two Markov models give the probability of each character after the one before: one for random
strings, one for ordinary words and identifiers.  A long token whose log-likelihood ratio favours
the random model is reported.  The models are trained on labelled tokens of a sample of documents.
"""

from __future__ import annotations

import math
import string
from importlib import import_module

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.expressions import SPANS, let, regex_spans, running
from tablewright.llm.inputs import documents

#: Base kinds: the pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: What a text must hold for a pattern to be tried; it keeps long scans cheap.
GATES = {"assign": r"(?i)(?:passw(?:or)?d|secret|token|api_?key)[\"']?\x20*[:=]", "access": "AKIA", "hex": r"[0-9a-f]{32}"}
KINDS = [*PATTERNS, "random"]
#: Later than any place in a text.
LAST = 2**31 - 1

ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-="
#: Modules whose names are examples of identifiers, and how often each name counts.
CODE_MODULES = ["argparse", "email.message", "http.server", "logging.handlers", "threading", "unittest", "urllib.request", "xml.dom.minidom", "xml.sax.handler"]
NAME_WEIGHT = 20
#: Tokens that the models judge: long enough to tell, with a letter, and with a digit or a change of case inside.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9]|[A-Z]*[a-z+/_=-]+[A-Z])[A-Za-z0-9+/_=-]{19,}+"
TOKEN_GATE = r"[A-Za-z0-9+/_=-]{19}"


def _pair_codes(token: Column) -> Column:
    """For each two neighbouring characters, their place in a flat table of the alphabet's pairs."""
    codes = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return let(codes, lambda at: F.transform(F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), lambda code, i: at[i] * len(ALPHABET) + code))


def code_names() -> list[str]:
    """Names of functions, classes and constants in Python's own library, as examples of identifiers."""
    modules = [import_module(m) for m in CODE_MODULES]
    owners = modules + [c for m in modules for c in vars(m).values() if isinstance(c, type)]
    return sorted({name for owner in owners for name in dir(owner) if len(name) >= 4})


def _joined(words: Column) -> Column:
    """Three neighbouring words each as one identifier: camel case, snake case and a path."""
    def names(i: Column) -> Column:
        a, b, c = (F.get(words, 3 * i + k) for k in range(3))
        return F.array(F.concat(F.lower(a), F.initcap(b), F.initcap(c)), F.concat_ws("_", a, b, c), F.concat_ws("/", F.lower(a), F.lower(b), F.initcap(c)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / 3).cast("int")), names))


def labelled_tokens(df: DataFrame, sample_rows: int = 2000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Training tokens (token, random) from the ``sample_rows`` documents with the smallest id hashes.

    Ordinary ones are names from code, the documents' own words without digits, and these words joined as
    identifiers and paths are.  For each document there are also three strings that are random by construction: a
    digest in hexadecimal, base 64 and upper case.  The sample is the same however the table is stored.
    """
    docs = df.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    chosen = docs.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = docs.join(F.broadcast(chosen.withColumnRenamed("id", "chosen")), F.col("id").eqNullSafe(F.col("chosen")), "left_semi")
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z_-]{4,}"), F.lit(0))
    ordinary = sample.select(F.explode(let(words, lambda w: F.concat(w, _joined(w)))).alias("token"))
    names = df.sparkSession.createDataFrame([(name,) for name in code_names()], "token string")
    ordinary = ordinary.unionByName(names.withColumn("token", F.explode(F.array_repeat("token", NAME_WEIGHT)))).where("token IS NOT NULL")
    digest = F.sha2(F.concat(F.lit("sample "), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    strings = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")))
    random = chosen.select(F.explode(strings).alias("token"), F.lit(True).alias("random"))
    return random.unionByName(ordinary.withColumn("random", F.lit(False)))


def train_character_models(tokens: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, for every pair of characters in ALPHABET.

    Counts are summed in Spark; at most two for each pair of characters reach the driver.
    """
    size = len(ALPHABET)
    known = tokens.filter(F.col("token").rlike(f"^[{ALPHABET.replace('-', '')}-]{{2,}}$"))
    counted = known.select("random", F.explode(_pair_codes(F.col("token"))).alias("pair")).groupBy("random", "pair").count().collect()
    counts = {kind: [0.0] * size**2 for kind in (True, False)}
    for random, pair, n in counted:
        counts[random][pair] = n
    logs = {}
    for kind, table in counts.items():
        rows = [sum(table[i : i + size]) for i in range(0, size**2, size)]
        logs[kind] = [math.log((n + 0.5) / (rows[i // size] + 0.5 * size)) for i, n in enumerate(table)]
    return [round(a - b, 4) for a, b in zip(logs[True], logs[False])]


def random_score(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs; above 0 it looks random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    return let(
        _pair_codes(token),
        lambda pairs: F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.greatest(F.size(pairs), F.lit(1)),
    )


def _found(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    spans = regex_spans(text, pattern)
    counted = lambda s: F.length(F.regexp_extract(s["text"], pattern, group)) >= least
    return F.when(text.rlike(GATES[kind]), F.filter(spans, counted)).otherwise(F.array().cast(SPANS))


def secrets_report(df: DataFrame, ratios: list[float], threshold: float = 0.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in each text: n_assign, n_access, n_hex, base_sha256, spans.

    Spans are written kind:start:end in the order of start and then of KINDS, in characters.  A
    token that overlaps a base span isn't reported again as ``random``.  Null and empty texts have
    none, rows with one id are judged one by one, and other columns are not read.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    tokens = F.when(content.rlike(TOKEN_GATE), regex_spans(content, TOKEN)).otherwise(F.array().cast(SPANS))
    found = df.select(F.col(doc_id).alias("doc_id"), *[_found(content, kind).alias(kind) for kind in PATTERNS], tokens.alias("tokens"))

    def listed(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.concat(*[listed(kind, F.col(kind)) for kind in PATTERNS])
    with_base = found.withColumn("base", base)

    def apart(places: Column) -> Column:
        """Tokens that no base span overlaps: none before reaches into them, and none after starts inside."""
        ends = F.transform(places, lambda p: F.when(p["token"], F.lit(0)).otherwise(p["end"]))
        starts = F.transform(F.reverse(places), lambda p: F.when(p["token"], F.lit(LAST)).otherwise(p["start"]))
        around = F.struct(let(ends, lambda e: running(e, F.greatest, 0)).alias("reached"), F.reverse(let(starts, lambda s: running(s, F.least, LAST))).alias("next"))
        return let(around, lambda a: F.filter(places, lambda p, i: p["token"] & (a["reached"][i] <= p["start"]) & (a["next"][i] >= p["end"])))

    place = lambda spans, token: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(token).alias("token"), s["end"].alias("end"), (s["text"] if token else F.lit("")).alias("text")))
    new = F.filter(let(F.array_sort(F.concat(place(F.col("base"), False), place(F.col("tokens"), True))), apart), lambda t: random_score(t["text"], ratios) > threshold)
    return with_base.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.concat("base", listed("random", new))).alias("spans"),
    )


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    docs = documents(spark, data_dir)
    return secrets_report(docs, train_character_models(labelled_tokens(docs)))
