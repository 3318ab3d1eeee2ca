"""Token files and packing: exact round trips against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm.inputs import tokenizer_file
from tablewright.llm.packing import best_cuts, pack_documents
from tablewright.llm.wavelet import WaveletMatrix, find_token, read_documents, write_token_shards
from tablewright.tables import run_folder


def encoded(rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [(doc, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]) for doc, text in rows]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (700, 1), (5000, 70000), (4096, 9)])
def test_wavelet_matrix_answers_like_the_array(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.to_array() == ids).all()
    for at in range(0, size, 97):
        assert matrix.access(at) == ids[at]
        assert matrix.rank(int(ids[at]), at) == (ids[:at] == ids[at]).sum()
        assert (matrix.positions(int(ids[at])) == np.flatnonzero(ids == ids[at])).all()
    assert matrix.rank(1 << 20, size) == 0 and len(matrix.positions(1 << 20)) == 0


def test_token_files_hold_all_documents_in_order(spark, docs, rows):
    shards = write_token_shards(docs, run_folder(spark, "t"), tokenizer_file(), tokens_per_shard=1500)
    assert shards.count() > 3
    got = sorted(read_documents(shards, with_ids=True).collect(), key=lambda r: r.start)
    expected = encoded(rows, 2)
    assert [r.doc_id for r in got] == sorted((d for d, _ in expected), key=lambda d: (d is not None, d))
    assert sorted(map(tuple, (r.ids for r in got))) == sorted(tuple(ids) for _, ids in expected)
    assert all(r.ids_crc32 == crc(r.ids) and r.n_tokens == len(r.ids) for r in got)
    assert [r.start for r in got] == np.concatenate([[0], np.cumsum([r.n_tokens for r in got])[:-1]]).tolist()
    stream = [i for r in got for i in r.ids]
    token = stream[5]
    assert sorted(r.position for r in find_token(shards, token).collect()) == [i for i, t in enumerate(stream) if t == token]


def test_token_files_of_nothing(spark, no_docs):
    shards = write_token_shards(no_docs, run_folder(spark, "t"), tokenizer_file())
    assert read_documents(shards).count() == 0


@pytest.mark.parametrize("at_once", [500, 1 << 20])
def test_packing_loses_nothing_and_pads_little(docs, rows, at_once):
    pieces = pack_documents(docs, tokenizer_file(), length=256, with_ids=True, tokens_at_once=at_once).collect()
    sequences, texts = {}, {}
    for p in pieces:
        assert p.length == len(p.ids) > 0 and crc(p.ids) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append(p)
        texts.setdefault(p.doc_id, []).append(p)
    sizes = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.concatenate([[0], np.cumsum([p.length for p in parts])[:-1]]).tolist()
        sizes.append(sum(p.length for p in parts))
    assert max(sizes) <= 256
    assert sum(256 - n for n in sizes if n & (n - 1)) < 0.05 * sum(sizes)
    for doc, ids in encoded(rows, 1):
        if doc not in (None, 7):  # 7 stands three times
            parts = sorted(texts[doc], key=lambda p: p.start)
            assert [i for p in parts for i in p.ids] == ids and parts[0].doc_tokens == len(ids)
    assert sum(sizes) == sum(len(ids) for _, ids in encoded(rows, 1))


def test_best_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 40))])
        penalties = rng.integers(0, 9, 41)
        length, exempt = 12, [4, 8]
        cost = lambda a, b: 0 if b - a in exempt else length - (b - a)
        least = [0] + [10**9] * 40
        for i in range(1, 41):
            least[i] = min(least[j] + cost(places[j], places[i]) + penalties[i] for j in range(i) if places[i] - places[j] <= length)
        cuts = best_cuts(places, penalties, length, exempt)
        assert cuts[0] == 0 and cuts[-1] == 40
        assert sum(cost(places[a], places[b]) + penalties[b] for a, b in zip(cuts, cuts[1:])) == least[40]


def test_packing_of_nothing(no_docs):
    assert pack_documents(no_docs, tokenizer_file()).count() == 0
