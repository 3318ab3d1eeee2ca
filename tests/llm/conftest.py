"""Small documents with everything that real tables hold: nulls, copies, empty and very long texts."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu la me ni po ru ta ve xi zo".split()


def sentence(seed: int, words: int) -> str:
    """Invented running text; the same seed gives the same words."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))
        out.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(out)


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    passage = sentence(1000, 60)
    texts = [sentence(i, 40 + 7 * i) for i in range(12)]
    out = [(i, t) for i, t in enumerate(texts)]
    out += [(20, texts[3]), (21, texts[3] + " Ba."), (22, texts[5].replace("\n", " ", 1))]  # copies and a near copy
    out += [(30, sentence(50, 30) + " " + passage), (31, passage + "\n" + sentence(51, 30))]  # one passage, two contexts
    out += [(40, None), (41, ""), (42, " \n\t "), (43, "Äé ß ΑΣ ́x don't <|endoftext|> 12,5 𝒳 \x85 a b")]
    out += [(44, "word " * 3000), (45, sentence(60, 5000)), (46, "x" * 20000), (None, texts[0]), (7, texts[7]), (7, texts[7])]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns whose names operators use themselves."""
    schema = "doc_id long, text string, start long, n_words string, spans int, kept boolean, fingerprint string, doc int, row string"
    return spark.createDataFrame([(i, t, 1, "x", None, False, None, 0, "r") for i, t in rows], schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


def same_rows(got, expected) -> None:
    """Equal as bags of rows, nulls included."""
    key = lambda row: [(v is None, str(v)) for v in row]
    assert sorted((tuple(r) for r in got), key=key) == sorted((tuple(r) for r in expected), key=key)
