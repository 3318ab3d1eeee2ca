"""Token ids of whole text columns, by a byte-level BPE tokenizer that drops white space.

Such a tokenizer never joins characters across white space, so every distinct
space-separated piece of a batch needs encoding only once.  The tokenizers library does all
encoding; this module splits, looks up and puts the ids back in order.  Plain runs of letters go to the
library's model at once, which takes a quarter of the time of its normalizing and splitting steps.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Space-separated text that is left whole for the library: apostrophes, reserved tokens,
#: control characters and everything that Unicode composition may change.
WHOLE = regex.compile(r"['\x00-\x1f\x7f-\xa0\xad\u0300-\U0010ffff]|<\|")

#: Runs of letters, single numbers and runs of other characters are encoded independently; a line break parts words.
RUNS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")


def byte_letters() -> dict[int, str]:
    """The letters that stand for bytes without a printable character of their own, in the order of the bytes."""
    letters = ByteLevel.alphabet()
    return dict(zip([b for b in range(256) if chr(b) not in letters], sorted(c for c in letters if ord(c) > 255)))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many runs, one after another: start, start + 1, ... for each run."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class TextEncoder:
    """Encodes Arrow string arrays; remembers the ids of the words it has seen.

    ``remembered`` bounds the words, and the runs within them, that are kept before the encoder
    starts anew; each takes about 200 bytes.
    """

    def __init__(self, path: str, remembered: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.remembered = remembered
        #: Ids as the bytes of 32-bit numbers; a run takes far longer to encode than to remember.
        self.runs: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """Ids of all words, and how many each has; none of them matches WHOLE."""
        known = self.runs
        if len(known) > self.remembered:
            known.clear()
        known["\n"] = b""
        runs = RUNS.findall("\n".join([*words, ""]).lower())
        for run in set(runs).difference(known):
            letters = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
            known[run] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        coded = [known[run] for run in runs]
        ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))) // 4
        last = np.fromiter(map("\n".__eq__, runs), bool, len(runs))
        return b"".join(coded), np.diff(ends[last], prepend=0)

    def _look_up(self, words: list[str]) -> np.ndarray:
        """The row of each word in this worker's memory; new words are encoded first."""
        if len(self.rows) > self.remembered:
            self._forget()
        new = [w for w in words if w not in self.rows]
        if new:
            whole = dict.fromkeys(filter(WHOLE.search, new))
            plain = [w for w in new if w not in whole] if whole else new
            ids, lengths = self._encode_words(plain)
            others = [coded.ids for coded in self.tokenizer.encode_batch_fast(list(whole), add_special_tokens=False)]
            lengths = np.concatenate([lengths, np.array([len(o) for o in others], np.int64)])
            first, at = len(self.rows), len(self.ids)
            self.rows.update(zip([*plain, *whole], range(first, first + len(new))))
            self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint32), *[np.array(o, np.uint32) for o in others]])
            self.starts = np.concatenate([self.starts, at + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text starts in them (one more entry at the end).

        A null text has no ids.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        bounds = words.offsets.to_numpy().astype(np.int64)
        coded = words.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        rows = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        word = rows[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ragged(self.starts[word], lengths)], ends[bounds - bounds[0]]


@lru_cache(maxsize=1)
def encoder(path: str, remembered: int = 500_000) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the worker."""
    return TextEncoder(path, remembered)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """Cut a batch so that each part holds about ``most_bytes`` of ``column``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // most_bytes
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
