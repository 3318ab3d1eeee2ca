"""Find benchmark items inside documents with a generalised suffix automaton, and cut them out.

The automaton holds every run of words of the items.  Feeding it a document word by word keeps
the length of the longest run that ends at each word, so one pass finds every shared passage.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.inputs import documents
from tablewright.tables import read_table, run_folder

#: Letters A-Z become a-z; everything else below 128 but digits and a-z parts words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Item words in one automaton, about 150 MB; more items fill further ones, so a worker's memory stays bounded.
WORDS_AT_ONCE = 200_000
#: Bytes of documents that a task holds to scan them with several automata in turn.
BLOCK = 64 << 20


class ItemAutomaton:
    """Suffix automaton over the word lists of many items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: For a state of at least ``window`` words: the state of their last ``window`` words.
        self.core = [-1] * len(self.next)
        #: The longest whole item, shorter than a window, that ends each state's run.
        self.short = [-1] * len(self.next)
        self.items: dict[int, set[str]] = {}
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for v in order:
            if self.length[v] >= window:
                self.core[v] = v if self.length[self.link[v]] < window else self.core[self.link[v]]
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.items.setdefault(self.core[state], set()).add(name)
            if len(words) < window:
                self.items.setdefault(state, set()).add(name)
                self.short[state] = state
        for v in order:
            if self.short[v] < 0:
                self.short[v] = self.short[self.link[v]]

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of ``state``'s longest run followed by ``word``, parted from longer ones."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._add(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside found windows, and the names of the items these come from."""
        following, link, length, core, short, window = self.next, self.link, self.length, self.core, self.short, self.window
        root = following[0]
        runs: list[tuple[int, int]] = []
        found: set[int] = set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            if not state:
                if word not in root:
                    continue
                state, matched = root[word], 1
            else:
                while state and word not in following[state]:
                    state = link[state]
                    matched = length[state]
                if word in following[state]:
                    state = following[state][word]
                    matched += 1
                else:
                    continue
            reach = 0
            if matched >= window:
                reach = matched
                found.add(core[state])
            item = short[state if matched == length[state] else link[state]]
            while item > 0:
                reach = max(reach, length[item])
                found.add(item)
                item = short[link[item]]
            if reach:
                start = end - reach
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, end))
        return runs, {name for state in found for name in self.items[state]}


def _automata(items: DataFrame, window: int, item_id: str, text: str) -> list[str]:
    """Files with one automaton each, of at most WORDS_AT_ONCE words and one item, in the shared scratch folder.

    Items are dealt out so that a task gets about as many words as fill one automaton.
    """
    spark, at_once = items.sparkSession, WORDS_AT_ONCE
    named = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).cast("string").alias("text"))
    n_words = named.agg(F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            return pa.record_batch([pa.array([zlib.compress(pickle.dumps(ItemAutomaton(held, window)), 1)], pa.binary())], names=["automaton"])

        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                words = (content or "").encode().translate(FOLD).split()
                held.append((name or "", words))
                size += len(words)
                if size >= at_once:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    folder = run_folder(spark, "automata")
    blocks = named.repartition(n_words // at_once + 1).mapInArrow(build, "automaton binary")
    blocks.write.option("maxRecordsPerFile", 1).parquet(folder)
    return sorted(spark.read.schema(blocks.schema).parquet(folder).inputFiles())


def _unpacked(file: str) -> ItemAutomaton | None:
    """The automaton in a file; that of a task without items has none."""
    store, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))  # Spark's names for the same storage
    packed = pq.read_table(path, filesystem=store).column("automaton").to_pylist()
    return pickle.loads(zlib.decompress(packed[0])) if packed else None


class _Scanner:
    """Scans texts with each automaton in turn; holds one unpacked automaton at a time."""

    def __init__(self, automata: list[str]):
        self.automata, self.at, self.held = automata, -1, None

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches; with several automata put together to BLOCK bytes, as each block loads all of them."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK or len(self.automata) < 2:
                yield pa.concat_batches(held)
                held, size = [], 0
        if held:
            yield pa.concat_batches(held)

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text: how many words it has, the runs of hit words, and the items found."""
        words = [t.translate(FOLD).split() for t in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
        out = [(len(w), [], set()) for w in words]
        for i, file in enumerate(self.automata):
            if self.at != i:
                self.held = None
                self.held, self.at = _unpacked(file), i
            if self.held is None:
                continue
            for (_, runs, names), w in zip(out, words):
                more, found = self.held.scan(w)
                runs += more
                names |= found
        return [(n, _merged(runs) if len(self.automata) > 1 else runs, names) for n, runs, names in out]


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def contamination_report(
    docs: DataFrame, items: DataFrame, window: int = 10,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """For each document, the words that stand in any ``window`` consecutive words of an item.

    An item with fewer words counts as one window; one without words is never found.  Null texts
    have no words.  A null item id is written as an empty one.  Returns doc_id, n_words, n_hit,
    n_items, items_sha256 (of the sorted, comma-joined item ids), contaminated, items.
    """
    automata = _automata(items, window, item_id, item_text)
    schema = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(automata)
        for batch in scanner.blocks(batches):
            rows = []
            for (n, runs, names), doc in zip(scanner.scan(batch.column("text")), batch.column("doc_id").to_pylist()):
                names, hit = sorted(names), sum(b - a for a, b in runs)
                rows.append((doc, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0, names))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(scan, schema)


def remove_items(
    docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.8,
    text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Cut every found passage out of the texts; drop documents that consist mostly of them.

    A document goes if more than ``max_share`` of its words are hit.  Other columns and rows stay
    as they are.  A cut reaches from the passage's first word to its last.
    """
    automata = _automata(items, window, item_id, item_text)
    at = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(automata)
        for batch in scanner.blocks(batches):
            texts, keep = batch.column(at).to_pylist(), []
            for i, (n, runs, _) in enumerate(scanner.scan(batch.column(at))):
                keep.append(sum(b - a for a, b in runs) <= max_share * n)
                if runs and keep[-1]:
                    raw, left = texts[i].encode(), 0
                    words, parts = [m.span() for m in WORD.finditer(raw)], []
                    for a, b in runs:
                        parts.append(raw[left : words[a][0]])
                        left = words[b - 1][1]
                    texts[i] = b"".join([*parts, raw[left:]]).decode()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.string())).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item, and of which items."""
    return contamination_report(documents(spark, data_dir), read_table(spark, data_dir, "benchmark", "item_id", "text"))
