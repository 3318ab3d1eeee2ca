"""Set phrases against counting every phrase in one process."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm import phrases
from tests.llm.conftest import same_rows, sentence


def plain(rows, longest=3, least=10, percent=50, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in frequent.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                held[inner] = max(held[inner], a)
        scored = []
        for p, a in frequent.items():
            if 100 * held[p] < percent * a:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts():
    common = "New York is  a\tbig city, and new york it stays. The big city sleeps"
    rows = [(common, "en")] * 7 + [(sentence(i, 300), lang) for i in range(20) for lang in ("en", None, "xx")]
    rows += [(None, "en"), ("", None), (" \n ", "de"), ("Ä ä Ä ä " * 30, "de"), ("one " * 50, "de"), ("a. b! c", "nl"), ("new york " * 4, "en")]
    return rows


@pytest.fixture(scope="module")
def frame(spark, texts):
    """With further columns whose names the operator uses itself."""
    return spark.createDataFrame([(t, l, 1, "x", 2) for t, l in texts], "text string, lang string, n int, phrase string, a int").repartition(5)


@pytest.mark.parametrize("settings", [{}, {"longest": 4, "least": 5}, {"longest": 2, "least": 1, "top": 30}])
def test_equals_counting_everything(frame, texts, settings):
    same_rows(phrases.collocations(frame, **settings).collect(), plain(texts, **settings))


def test_long_texts_are_cut_between_pieces(frame, texts, monkeypatch):
    chunks = list(phrases._chunks([t.encode() for t, _ in texts if t] + [b"word, " * 1000]))
    monkeypatch.setattr(phrases, "CHUNK", 100)
    short = list(phrases._chunks([t.encode() for t, _ in texts if t] + [b"word, " * 1000]))
    assert len(short) > 20 * len(chunks)
    pieces = lambda parts: Counter(b" ".join(p.split()) for part in parts for p in part.split(b".") if p.split())
    assert pieces(short) == pieces(chunks)


def test_no_texts(frame):
    assert phrases.collocations(frame.limit(0)).count() == 0
