"""Phrases whose words occur together more than apart, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again.  Words are counted from
the start.  A longer phrase is counted from the first scan after both phrases that it holds, one word
shorter, have reached the threshold; after one full cycle of shards its count is complete.  So
several lengths are counted in one scan, and phrases that cannot be frequent are never counted.

When a phrase reached the threshold is kept in an array of fixed size, indexed by the phrase's hash.
Phrases that share an entry only make some others be counted needlessly: every phrase is counted
over exactly one cycle or not at all, so all counts are exact.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formulary.llm.storage import stored
from formulary.llm.words import Texts, byte_set, mix, text_slices
from formulary.session import fresh_subdir

LONGEST = 4
SHARDS = 3
#: Entries of the array that says when phrases reached the threshold, a byte each.
SLOTS = 1 << 24
#: By how many bits a phrase's number is shifted to find its entry there, and in the array that rules out chance matches.
SHIFT, SECOND_SHIFT = 2, 32
NEVER = 255
SLICE_BYTES = 1 << 20
#: Entries in which a task remembers the phrases it has spelled; a phrase that lost its entry is spelled again.
REMEMBERED = 1 << 23
#: Words that are looked at together when a shard is scanned.
SCAN_WORDS = 1 << 18

_BREAK = byte_set(b".,;:!?\n\v\f\r")
_WORD = ~(_BREAK | byte_set(b" \t"))
_ORDER = np.uint64(0xD6E8FEB86659FD93)


def _language_codes(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language, so that its words are counted apart from other languages'."""
    coded = langs.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in coded.dictionary.to_pylist()]
    return np.array(codes, dtype=np.uint64)[coded.indices.to_numpy()]


def _words(texts: Texts, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with a zero before every piece; where each text's begin there; the words' starts and ends."""
    starts, ends = texts.spans(_WORD[texts.data])
    row, piece = texts.row_of(starts), np.cumsum(_BREAK[texts.data])[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(piece) != 0)
    at = np.arange(len(starts)) + np.cumsum(new)
    out = np.zeros(len(starts) + int(new.sum()), dtype=np.uint64)
    out[at] = np.maximum(mix(texts.hashes(starts, ends) + codes[row]), np.uint64(1))
    first = np.searchsorted(row, np.arange(texts.rows + 1))
    begins = np.append(at, len(out) + 1)[first] - 1
    where = np.zeros((2, len(out)), dtype=np.int64)
    where[:, at] = starts, ends
    return out, begins, where[0], where[1]


def _phrases(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length the phrase from each word on, and whether it lies within a piece.

    The last two bits of a phrase's number tell its length.
    """
    tag = np.uint64(LONGEST - 1)
    phrase, whole = words, words != 0
    out = [(words & ~tag, whole)]
    for k in range(1, LONGEST):
        phrase = mix(phrase[:-1] * _ORDER + words[k:])
        whole = whole[:-1] & (words[k:] != 0)
        out.append((phrase & ~tag | np.uint64(k), whole))
    return out


def _slot(phrase: np.ndarray, shift: int, slots: int) -> np.ndarray:
    return (phrase >> np.uint64(shift) & np.uint64(slots - 1)).astype(np.int64)


def _slots_of(counts: DataFrame, shift: int) -> np.ndarray:
    """The distinct entries of some phrases; there are no more than the array has."""
    slot = F.shiftrightunsigned("phrase", shift).bitwiseAND(F.lit(SLOTS - 1)).cast("int")
    return counts.select(slot.alias("slot")).distinct().toArrow().column(0).to_numpy()


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = _language_codes(batch.column(0))
        for lo, hi, texts in text_slices(batch.column(1), lower=True, slice_bytes=SLICE_BYTES):
            words, begins, _, _ = _words(texts, codes[lo:hi])
            blobs = pa.Array.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer((begins * 8).astype(np.int32)), pa.py_buffer(words)])
            counts = np.diff(np.concatenate(([0], np.cumsum(words != 0)))[begins])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(counts), blobs], names=["lang", "n_words", "words"])


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The words of a column of stored texts, some texts at a time."""
    kept, size = [], 0
    for blob in column:
        kept.append(np.frombuffer(blob.as_buffer(), dtype=np.uint64))
        size += len(kept[-1])
        if size > SCAN_WORDS:
            yield np.concatenate(kept)
            kept, size = [], 0
    if kept:
        yield np.concatenate(kept)


def _packed(array: np.ndarray) -> bytes:
    """A mostly empty array in the form in which it is sent to tasks."""
    return zlib.compress(array.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.uint8)


def _counts(step: int, packed: bytes):
    """Count, in one scan, every phrase whose cycle includes this step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = _unpacked(packed)
        for batch in batches:
            for words in _blocks(batch.column(0)):
                shorter = None
                for phrase, whole in _phrases(words):
                    at = np.flatnonzero(whole)
                    if shorter is None:
                        start = np.zeros(len(at), dtype=np.int16)
                    else:
                        start = np.maximum(shorter[at], shorter[at + 1]) + np.int16(1)
                    now = (start <= step) & (step < start + SHARDS)
                    found, first, n = np.unique(phrase[at[now]], return_index=True, return_counts=True)
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(start[now][first]), pa.array(n)], names=["phrase", "start", "n"])
                    shorter = reached[_slot(phrase, SHIFT, len(reached))].astype(np.int16)

    return run


def frequent_phrases(shards: DataFrame, min_count: int) -> DataFrame:
    """Exact counts of all phrases found ``min_count`` times: columns ``phrase`` and ``n``."""
    reached = np.full(SLOTS, NEVER, dtype=np.uint8)
    counts, step, last = None, 0, -1
    # Phrases that start after step ``last`` are complete after ``SHARDS`` more steps.
    while step <= last + SHARDS:
        rows = shards.where(F.col("shard") == step % SHARDS).select("words").mapInArrow(_counts(step, _packed(reached)), "phrase long, start short, n long")
        rows = rows if counts is None else rows.union(counts)
        sums = rows.groupBy("phrase").agg(F.max("start").alias("start"), F.sum("n").alias("n"))
        counts = stored(sums.where((F.col("n") >= min_count) | (F.col("start") + SHARDS - 1 > step)), "phrase_counts")
        slots = _slots_of(counts.where((F.col("n") >= min_count) & (F.col("phrase").bitwiseAND(F.lit(LONGEST - 1)) < LONGEST - 1)), SHIFT)
        new = slots[reached[slots] == NEVER]
        if len(new):
            reached[new], last = step, step
        step += 1
    return counts.select("phrase", "n")


def _spelled(packed_flags: bytes, more_flags: bytes):
    """Text and parts of the phrases with entries in both arrays, most of them once for a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(REMEMBERED, dtype=np.uint64)
        arrays = [(_unpacked(packed).view(bool), shift) for packed, shift in ((packed_flags, SHIFT), (more_flags, SECOND_SHIFT))]
        for batch in batches:
            codes, langs = _language_codes(batch.column(0)), batch.column(0)
            for lo, hi, texts in text_slices(batch.column(1), lower=True, slice_bytes=SLICE_BYTES):
                words, _, starts, ends = _words(texts, codes[lo:hi])
                raw, phrases = texts.data.tobytes(), _phrases(words)
                for k in range(1, LONGEST):
                    phrase, whole = phrases[k]
                    at = np.flatnonzero(whole)
                    for wanted, shift in arrays:
                        at = at[wanted[_slot(phrase[at], shift, len(wanted))]]
                    at = at[seen[_slot(phrase[at], SHIFT, REMEMBERED)] != phrase[at]]
                    found, first = np.unique(phrase[at], return_index=True)
                    at = at[first]
                    if not len(at):
                        continue
                    seen[_slot(found, SHIFT, REMEMBERED)] = found
                    text = [b" ".join(raw[starts[j] : ends[j]] for j in range(i, i + k + 1)).decode() for i in at.tolist()]
                    parts = {(m, i): phrases[m][0][at + i].view(np.int64) for m in range(k) for i in range(k - m + 1)}
                    cuts = [(parts[j, 0], parts[k - j - 1, j + 1]) for j in range(k)]
                    inner = [part for (m, _), part in parts.items() if m]
                    yield pa.RecordBatch.from_arrays(
                        [
                            langs.take(pa.array(lo + texts.row_of(starts[at]))),
                            pa.array(phrase[at].view(np.int64)),
                            pa.array(text),
                            _lists([first for first, _ in cuts], len(at)),
                            _lists([rest for _, rest in cuts], len(at)),
                            _lists(inner, len(at)),
                        ],
                        names=["lang", "phrase", "text", "firsts", "rests", "inner"],
                    )

    return run


def _lists(columns: list[np.ndarray], n: int) -> pa.Array:
    values = np.stack(columns, axis=1).ravel() if columns else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(columns)), pa.array(values))


def collocations(docs: DataFrame, min_count: int = 30, most: int = 2_000, covered_percent: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    A phrase found ``a`` times is cut where its parts are least bound to each other: ``l`` and ``r`` are
    the counts of the parts there, and ``score`` is two million times ``a`` over their sum, rounded
    down.  ``n`` counts all words of the language.  A phrase is left out if some longer one holds it
    and accounts for ``covered_percent`` of its occurrences.

    Letters A to Z are lower-cased.  Phrases do not cross punctuation or line ends.  NULL texts are
    empty, NULL languages count as ``und``; texts of any length are read whole, repeated rows count
    each time, and an empty table gives no rows.  Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    path = fresh_subdir(docs.sparkSession, "words")
    dealt = rows.mapInArrow(_word_rows, "lang string, n_words long, words binary").withColumn("shard", F.monotonically_increasing_id() % SHARDS)
    dealt.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    shards = docs.sparkSession.read.schema("lang string, n_words long, words binary, shard int").parquet(path)
    counts = frequent_phrases(shards, min_count)
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("total"))

    wanted = np.zeros((2, SLOTS), dtype=bool)
    for flags, shift in zip(wanted, (SHIFT, SECOND_SHIFT)):
        flags[_slots_of(counts.where(F.col("phrase").bitwiseAND(F.lit(LONGEST - 1)) > 0), shift)] = True
    spelled = rows.mapInArrow(_spelled(*map(_packed, wanted)), "lang string, phrase long, text string, firsts array<long>, rests array<long>, inner array<long>")
    spelled = spelled.groupBy("phrase").agg(*(F.first(c).alias(c) for c in ("lang", "text", "firsts", "rests", "inner")))
    found = stored(spelled.join(counts, "phrase").withColumnRenamed("n", "a"), "phrases")

    cover = found.select(F.explode("inner").alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    free = found.join(cover, "phrase", "left").where(F.col("longer").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("longer") < F.lit(covered_percent).cast("decimal(20,0)") * F.col("a")))
    cuts = free.select("lang", "phrase", "text", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "cut"))
    cuts = cuts.select("lang", "phrase", "text", "a", "k", F.col("cut.firsts").alias("first"), F.col("cut.rests").alias("rest"))
    def part(name: str, n: str) -> DataFrame:
        return counts.select(F.col("phrase").alias(name), F.col("n").alias(n))

    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest")
    cuts = cuts.withColumn("score", F.expr("CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(19,0)) div (l + r)"))
    weakest = cuts.groupBy("lang", "phrase", "text", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = weakest.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
