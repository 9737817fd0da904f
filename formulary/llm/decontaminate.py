"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a test string.  The last
two words of the current window form a block.  A shift table tells how far the window can
move on without missing a test string; most blocks occur in none, so most words
are never looked at.  Where the shift is zero, the bucket of the block's hash lists
the test strings that end so, and a direct comparison of the words confirms one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.words import LOWER, Texts, byte_set, joined_slices, keep_rows, mix, text_slices

WINDOW_WORDS = 10
BLOCK_WORDS = 2
#: Text of the benchmark searched for in one pass, which bounds the tables each task holds.
PASS_BYTES = 16 << 20
TABLE_BITS = 16
LANES = 512

#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
IN_WORD = byte_set(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def _block_hash(words: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each position of ``last``."""
    total = words[last]
    for k in range(1, size):
        total = mix(total + words[last - k])
    return total


class TestStrings:
    """Shift table and suffix buckets for test strings of one length in words."""

    def __init__(self, length: int, strings: dict[bytes, set[str]]):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, dtype=np.int64)
        self.buckets: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        for _, _, texts in text_slices(pa.array(list(strings), pa.binary()).cast(pa.string())):
            starts, ends = texts.spans(texts.data != 32)
            words = texts.hashes(starts, ends)
            first = np.arange(texts.rows) * length
            for at in range(self.block - 1, length):
                slot = _block_hash(words, first + at, self.block) >> np.uint64(64 - TABLE_BITS)
                np.minimum.at(self.shift, slot.astype(np.int64), length - 1 - at)
            raw, suffix = texts.data.tobytes(), _block_hash(words, first + length - 1, self.block)
            for i, h in enumerate(suffix.tolist()):
                string = raw[texts.offsets[i] : texts.offsets[i + 1]]
                self.buckets[h][string] = strings[string]

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Ends of windows with shift zero.  Equal lanes of the words are walked side by side."""
        n = len(words)
        if n < self.length:
            return np.zeros(0, dtype=np.int64)
        edges = np.linspace(self.length - 1, n, min(LANES, n) + 1).astype(np.int64)
        at, stop, found = edges[:-1], edges[1:], []
        while True:
            going = at < stop
            at, stop = at[going], stop[going]
            if not len(at):
                return np.sort(np.concatenate(found)) if found else at
            step = self.shift[(_block_hash(words, at, self.block) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)


def _strings_of(items: list[tuple[str | None, str | None]], window: int) -> list[TestStrings]:
    """Test strings by length, each with the items that hold it."""
    by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        data = LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
        words = np.where(IN_WORD[data], data, 32).astype(np.uint8).tobytes().split(b" ")
        words = [w for w in words if w]
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            by_length[length][b" ".join(words[i : i + length])].add(item or "")
    return [TestStrings(length, dict(strings)) for length, strings in sorted(by_length.items())]


def search(texts: Texts, tests: list[TestStrings]) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Which text each word belongs to, whether it is hit, and the items found in each text."""
    starts, ends = texts.spans(IN_WORD[texts.data])
    row, words, raw = texts.row_of(starts), texts.hashes(starts, ends), texts.data.tobytes()
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in range(texts.rows)]
    for test in tests:
        last = test.candidates(words)
        last = last[row[last - test.length + 1] == row[last]]
        for p, h in zip(last.tolist(), _block_hash(words, last, test.block).tolist()):
            if bucket := test.buckets.get(h):
                first = p - test.length + 1
                string = b" ".join([raw[a:b] for a, b in zip(starts[first : p + 1].tolist(), ends[first : p + 1].tolist())])
                if found := bucket.get(string):
                    change[first] += 1
                    change[p + 1] -= 1
                    items[row[p]] |= found
    return row, np.cumsum(change)[:-1] > 0, items


def benchmark_passes(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                     window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> Iterator[list[TestStrings]]:
    """The benchmark's test strings in as many groups as its size asks for.

    Each group holds the items of one hash range, about ``pass_bytes`` of text.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / pass_bytes))
    for k in range(n):
        group = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield _strings_of([tuple(r) for r in group.collect()], window)


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document with its words inside benchmark passages and the items they come from.

    A larger benchmark takes several passes; each adds its hits to the row.  NULL and
    empty texts have no words.  An item without words is never found, an item of
    fewer than ten words is one test string, and a NULL item id reads as the empty
    string.  Items that share an id count once.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast("binary").alias("hit"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    passes = list(benchmark_passes(benchmark, **options))

    def run(tests: list[TestStrings], last: bool):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo, hi, texts in text_slices(batch.column(1), lower=True):
                    row, hit, items = search(texts, tests)
                    before = [b"" if b is None else b for b in batch.column(2).slice(lo, hi - lo).to_pylist()]
                    if any(before):
                        hit = hit | np.frombuffer(b"".join(before), dtype=bool)
                    n_words = np.bincount(row, minlength=texts.rows)
                    ends = np.cumsum(n_words)
                    items = [sorted(new.union(old)) for new, old in zip(items, batch.column(5).slice(lo, hi - lo).to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(lo, hi - lo),
                         pa.nulls(texts.rows, pa.string()) if last else batch.column(1).slice(lo, hi - lo),
                         pa.nulls(texts.rows, pa.binary()) if last else pa.array([hit[e - n : e].tobytes() for e, n in zip(ends, n_words)], pa.binary()),
                         pa.array(n_words), pa.array(np.bincount(row[hit], minlength=texts.rows)), pa.array(items, pa.list_(pa.string()))],
                        names=["doc_id", "text", "hit", "n_words", "n_hit", "item_ids"],
                    )
        return add

    for k, tests in enumerate(passes):
        found = found.mapInArrow(run(tests, k == len(passes) - 1), f"doc_id {kind}, text string, hit binary, n_words long, n_hit long, item_ids array<string>")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "item_ids", (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    for tests in benchmark_passes(benchmark, **options):
        def judge(texts: Texts, tests: list[TestStrings] = tests) -> dict[str, np.ndarray]:
            row, hit, _ = search(texts, tests)
            return {"clean": np.bincount(row[hit], minlength=texts.rows) == 0}

        docs = keep_rows(docs, lambda column, judge=judge: joined_slices(column, judge, lower=True), "clean", text)
    return docs
