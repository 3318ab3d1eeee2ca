"""Judge web pages by URL rules, and hosts that no rule covers by the company they keep.

Trust spreads from hosts with allowed pages along their links; distrust spreads from hosts with
blocked pages against the links, to those that point at them.  Both are personalised PageRank over
the host graph.  A domain and its subdomains count as linked both ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables import read_table, stored

#: (verdict, rule): a host, with all its subdomains, and the beginning of a path.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
PARTS = r"(?s)^(?:(?!://).)*+://([^/?#]*)([^?#]*)"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Public suffixes of two labels, below which anyone can have a domain.
SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty without ``://`` or for a null."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.regexp_extract(url, PARTS, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls."""
    fits, verdicts = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits, verdicts = F.when(here, rule).otherwise(fits), F.when(here, verdict).otherwise(verdicts)
    return fits, verdicts


def host_edges(pages: DataFrame, suffixes: list[str] = SUFFIXES) -> DataFrame:
    """``a, b, n``: how often pages of host a link to host b, and one for each level up to its registered domain.

    ``suffixes`` are the public suffixes of two labels; all others have one.
    """
    links = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("b"))
    links = links.select("a", F.translate("b", UPPER, LOWER).alias("b")).filter("a <> '' and b <> '' and a <> b").groupBy("a", "b").agg(F.count("*").alias("n"))
    links = stored(links, "links")
    hosts = pages.select("host").unionByName(links.select(F.col("b").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    above = F.size(labels) - F.when(F.substring_index("host", ".", -2).isin(suffixes), 2).otherwise(1) - 1
    levels = F.when(above > 0, F.sequence(F.lit(1), above)).otherwise(F.array().cast("array<int>"))
    name = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    up = hosts.select(F.explode(F.transform(levels, lambda i: F.struct(name(i).alias("a"), name(i + 1).alias("b"), F.lit(1).cast("long").alias("n")))).alias("e")).select("e.*").distinct()
    return links.unionByName(up).unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = 20, stay: float = 0.15) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``kind, host, rank``.

    ``edges`` are ``kind, a, b, n`` and ``seeds`` ``kind, host, weight``.  What reaches a host without
    edges ends there.  Ranks are stored every five rounds, so plans stay short.
    """
    out = edges.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    shares = stored(edges.join(out, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("total")).alias("share")), "shares")
    start = stored(seeds.select("kind", "host", (F.col("weight") * stay).alias("rank")), "ranks")
    ranks = start
    for done in range(1, rounds + 1):
        moved = shares.join(ranks.withColumnRenamed("host", "a"), ["kind", "a"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share") * (1 - stay)).alias("rank"))
        ranks = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if done % 5 == 0 or done == rounds:
            ranks = stored(ranks, "ranks")
    return ranks


def judge_pages(df: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    Without a rule, pages are blocked if distrust makes up more than ``threshold`` of what reaches
    their host; hosts that nothing reaches are allowed.  ``df`` has page_id, url and html, and
    nulls in any of them count as empty; rows with one id are judged one by one.
    """
    host, path = split_url(F.col("url"))
    parts = df.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("ruled"))
    kinds = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust")
    seeds = ruled.filter("ruled is not null").groupBy(kinds.alias("kind"), "host").agg(F.count("*").cast("double").alias("weight"))
    # Restart weights of each kind add up to one, so the kind with more pages doesn't drown the other.
    whole = seeds.groupBy("kind").agg(F.sum("weight").alias("whole"))
    seeds = seeds.join(whole, "kind").select("kind", "host", (F.col("weight") / F.col("whole")).alias("weight"))
    links = stored(host_edges(parts), "edges")
    edges = links.select(F.lit("trust").alias("kind"), "a", "b", "n").unionByName(links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    ranks = spread(edges, seeds)
    kind = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("rank"))), F.lit(0.0)).alias(name)
    scores = ranks.groupBy("host").agg(kind("trust"), kind("distrust"))
    judged = ruled.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL or its host's neighbourhood."""
    return judge_pages(read_table(spark, data_dir, "pages", "page_id", "url", "html"), RULES)
