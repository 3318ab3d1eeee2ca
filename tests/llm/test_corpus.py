"""Quality, near duplicates, repeated strings, URL judging and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import quality, repeats, simhash, urls
from tablewright.llm.components import connected_components
from tests.llm.conftest import same_rows, sentence

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_match_plain_counts(docs):
    expected = []
    for doc, text in docs.select("doc_id", "text").collect():
        text = text or ""
        w = SPACED.findall(text)
        seen, hit = Counter(tuple(w[a : a + 8]) for a in range(len(w) - 7)), set()
        for a in range(len(w) - 7):
            if seen[tuple(w[a : a + 8])] > 1:
                hit.update(range(a, a + 8))
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(w) < 20 or 100 * len(hit) > 30 * len(w)
        expected.append((doc, len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed))
    report = quality.quality_report(docs)
    same_rows([r[:7] for r in report.collect()], expected)
    assert report.filter("base_failed and kept").count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_quality_verdicts_agree_with_labels(spark):
    """The labels were not used for fitting, so this is accuracy on unseen judgements."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null").withColumnRenamed("quality", "label")
    judged = quality.text_quality_job(spark, folder).join(labels, "doc_id")
    right = judged.filter("not base_failed").agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def components(prints, distance):
    """Smallest member of each fingerprint's component, by comparing all with all."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {p: find(p) for p in prints}


def test_near_duplicates_match_all_pairs(docs):
    def plain(text):
        w = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[a : a + 3]) for a in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = [(doc, plain(text)) for doc, text in docs.select("doc_id", "text").collect()]
    root = components({p for _, p in rows}, 3)
    first = {}
    for doc, p in rows:
        if doc is not None:
            first[root[p]] = min(doc, first.get(root[p], doc))
    same_rows(simhash.near_duplicates(docs).collect(), [(doc, f"{p:016x}", first[root[p]]) for doc, p in rows])
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).select("doc_id").collect()}
    assert {0, 3, 7, 40} <= kept and not {20, 41, 42} & kept
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_go_row_by_row(spark):
    """One row of each group stays, whether its copies share the id, have another, or have none."""
    a, b, c, d = (sentence(seed, 60) for seed in (70, 71, 72, 73))
    rows = [(1, a), (2, b), (3, a), (3, c), (None, b), (None, d), (None, d)]
    df = spark.createDataFrame(rows * 2, "doc_id long, text string").repartition(3)
    same_rows(simhash.drop_near_duplicates(df).collect(), [(1, a), (2, b), (3, c), (None, d)])


@pytest.mark.parametrize("few", [1, 6])
def test_dense_and_sparse_fingerprint_groups_are_connected(spark, few, monkeypatch):
    monkeypatch.setattr(simhash, "FEW", few)
    rng = np.random.default_rng(5)
    prints = {0, (1 << 64) - 1}
    for centre in rng.integers(0, 1 << 63, 8).tolist():
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in set(rng.integers(0, 64, 3).tolist())))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links.collect())
    got = {r.node: r.root for r in connected_components(links).collect()}
    groups, expected = {}, {}
    for p in prints:
        s = p - (1 << 64) if p >> 63 else p
        groups.setdefault(got.get(s, s), set()).add(p)
    for p, r in components(prints, 3).items():
        expected.setdefault(r, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3)]
    got = {(r.node, r.root) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(101, 161)} | {(i, 7) for i in range(8, 40)}


@pytest.mark.parametrize("many", [1, 10_000])
def test_repeated_strings_match_a_count_of_all_strings(docs, many, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", many)
    texts = [(doc, (text or "").encode()) for doc, text in docs.select("doc_id", "text").collect()]
    for length in (200, 40):
        seen = Counter(b[a : a + length] for _, b in texts for a in range(len(b) - length + 1))
        expected = []
        for doc, b in texts:
            mark = bytearray(len(b))
            for a in range(len(b) - length + 1):
                if seen[b[a : a + length]] > 1:
                    mark[a : a + length] = b"\1" * length
            left = bytes(x for x, m in zip(b, mark) if not m)
            expected.append((doc, len(b), sum(mark), sum(1 for run in bytes(mark).split(b"\0") if run), hashlib.sha256(left).hexdigest()))
        same_rows([r[:5] for r in repeats.remove_repeats(docs, length).collect()], expected)


def test_repeated_strings_in_nothing(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0


def test_suffix_search_in_tiny_and_uniform_data():
    for text, length in ((b"ab\xff", 2), (b"aaaaaa\xff", 3), (b"\xff", 1), (b"abcabcab\xff", 3)):
        data = np.frombuffer(text, np.uint8)
        strings = [text[i : i + length] for i in range(len(text) - length)]
        assert repeats.repeated_places(data, length)[: len(strings)].tolist() == [strings.count(s) > 1 for s in strings]


def test_url_parts_and_longest_rule(spark):
    pages = [
        (1, "https://A.Example.org/en/1x?q#f", None), (2, "http://example.org/es/", ""), (3, "http://x.com/fr/a", None),
        (4, "x.com/de/", None), (5, None, None), (6, "http://org", None), (7, "s://y.net?a://b.org/", None), (8, "http://forg/", None),
    ]
    got = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), urls.RULES).orderBy("page_id").collect()
    assert [r[:4] for r in map(tuple, got)] == [
        (1, "a.example.org", "/en/1x", "example.org/en/1"), (2, "example.org", "/es/", "example.org/es/"), (3, "x.com", "/fr/a", "com/fr/"),
        (4, "", "", None), (5, "", "", None), (6, "org", "", None), (7, "y.net", "", None), (8, "forg", "/", None),
    ]
    assert [r.verdict for r in got][:3] == ["block", "block", "allow"]


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "http://bad.com/de/", ""), (2, "http://fan.net/", link("bad.com") * 3), (3, "http://good.com/fr/", link("friend.net")),
        (4, "http://friend.net/", ""), (5, "http://alone.net/", "<a href=/y>"),
    ]
    got = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), urls.RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    assert urls.judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), urls.RULES).count() == 0


def test_neighbours_under_a_public_suffix_are_strangers(spark):
    pages = [
        (1, "http://bad.com/de/", ""), (2, "http://shop.co.uk/", '<a href="http://bad.com/x">' * 3), (3, "http://church.co.uk/", ""),
        (4, "http://news.shop.co.uk/", ""),
    ]
    got = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), urls.RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "allow", 4: "block"}


def test_ranks_equal_a_plain_power_iteration(spark):
    rng = np.random.default_rng(2)
    size, stay = 12, 0.15
    counts = rng.integers(0, 4, (size, size)) * (rng.random((size, size)) < 0.3)
    counts[3] = 0  # links nowhere
    seeds = np.zeros(size)
    seeds[[0, 5]] = 0.75, 0.25
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ranks = stay * seeds
    for _ in range(20):
        ranks = (1 - stay) * ranks @ shares + stay * seeds
    edges = spark.createDataFrame([("t", str(a), str(b), int(counts[a, b])) for a, b in zip(*counts.nonzero())], "kind string, a string, b string, n long")
    start = spark.createDataFrame([("t", str(i), float(w)) for i, w in enumerate(seeds) if w], "kind string, host string, weight double")
    got = {int(r.host): r["rank"] for r in urls.spread(edges, start, 20, stay).collect()}
    assert np.allclose([got.get(i, 0.0) for i in range(size)], ranks)


def test_near_duplicates_keep_every_column(spark):
    df = spark.createDataFrame([(1, "a b c", 7, "x"), (2, "a b c", 8, "y")], "doc_id long, text string, row int, ROW_ string")
    assert simhash.drop_near_duplicates(df).collect() == [(1, "a b c", 7, "x")]


def test_many_copies_of_one_row_are_cut_whole(spark):
    row = (1, sentence(80, 400) + sentence(81, 40) * 2)
    df = spark.createDataFrame([row] * 3000 + [(2, sentence(80, 60))], "doc_id long, text string").repartition(4)
    got = repeats.remove_repeats(df).groupBy("doc_id", "n_bytes", "n_removed", "n_spans").count().collect()
    copies = {r.doc_id: r for r in got}
    assert len(got) == 2 and copies[1]["count"] == 3000 and copies[1].n_removed == copies[1].n_bytes == len(row[1].encode()) and copies[2].n_removed > 200


def test_pipeline_runs_every_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).schema.names == documents.columns, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.filter("offset = 0").count() == packed.select("sequence_id").distinct().count()
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
