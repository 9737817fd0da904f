"""Keep or reject documents by how far their text departs from normal language.

Two histograms describe a text: its kinds of characters, and its share of each
very common word.  Each language's reference is the same pair of histograms,
summed over all of its documents.  A document is rejected when the Jensen-Shannon
distance to its nearest reference is too large.  Short texts say little, so each
histogram only counts from a minimum length on.  Base rules on word count and
repeated wording come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.words import NOT_SPACE, Judge, Texts, byte_set, joined_slices, keep_rows, mix, repeated, report, text_slices

#: Very common words of each reference language, the categories of the word histogram.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on are this at from or an",
    "fr": "le la les de des du et un une en que qui dans pour par sur au est pas ce il elle",
    "de": "der die das und in zu den von mit ist im des dem nicht ein eine als auch es an auf für",
    "es": "el la los las de del y que en un una se por con no su para es al lo como más",
}

SYMBOLS = byte_set(b"#*$%&|<>")
#: Kinds of characters: lower case, upper case, digits, white space, sentence marks, other ASCII, beyond ASCII.
KINDS = 7
_KIND = np.full(256, 5, dtype=np.int64)
_KIND[97:123] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[~NOT_SPACE] = 3
_KIND[list(b".,;:?'\"-()")] = 4
_KIND[192:] = 6
_KIND[128:192] = KINDS  # bytes that continue a character do not count again

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CHARS = 200
MAX_KIND_DISTANCE = 0.27
MIN_COMMON_WORDS = 200
MAX_WORD_DISTANCE = 0.3


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    words = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    _, _, texts = next(text_slices(pa.array(words)))
    found = texts.hashes(texts.offsets[:-1], texts.offsets[1:])
    order = np.argsort(found)
    return found[order], order


N_COMMON = len({w for line in COMMON_WORDS.values() for w in line.split()})


def histograms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: counts of character kinds, and of common words with the rest last."""
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
    kinds = np.bincount(row * (KINDS + 1) + _KIND[texts.data], minlength=texts.rows * (KINDS + 1))
    lowered = Texts(np.where((texts.data >= 65) & (texts.data < 91), texts.data + 32, texts.data).astype(np.uint8), texts.offsets)
    letter = ((lowered.data >= 97) & (lowered.data < 123)) | (lowered.data >= 128)
    starts, ends = lowered.spans(letter)
    hashes = lowered.hashes(starts, ends)
    common, order = _common_hashes()
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    category = np.where(common[at] == hashes, order[at], N_COMMON)
    words = np.bincount(lowered.row_of(starts) * (N_COMMON + 1) + category, minlength=texts.rows * (N_COMMON + 1))
    return kinds.reshape(texts.rows, -1)[:, :KINDS], words.reshape(texts.rows, -1)


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated 3-word windows."""
    starts, ends = texts.spans(NOT_SPACE[texts.data])
    row = texts.row_of(starts)
    salt = mix(np.arange(texts.rows, dtype=np.uint64) + np.uint64(1))
    out: dict[str, np.ndarray] = {
        "n_words": np.bincount(row, minlength=texts.rows),
        "word_chars": texts.per_row(NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_row(SYMBOLS[texts.data]),
    }
    word_total = np.zeros(len(texts.data) + 1, dtype=np.int64)
    word_total[starts + 1] = 1
    np.cumsum(word_total, out=word_total)
    line_starts, line_ends = texts.spans(texts.data != 10)
    has_word = word_total[line_ends] > word_total[line_starts]
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_row = texts.row_of(line_starts)
    _, again = repeated(texts.hashes(line_starts, line_ends) ^ salt[line_row])
    out["n_dup_lines"] = np.bincount(line_row[again], minlength=texts.rows)
    covered = np.zeros(len(starts), dtype=bool)
    if len(starts) >= 3:
        h = texts.hashes(starts, ends)
        windows = mix(mix(mix(h[:-2]) + h[1:-1]) + h[2:]) ^ salt[row[:-2]]
        whole = np.flatnonzero(row[:-2] == row[2:])
        some, _ = repeated(windows[whole])
        for k in range(3):
            covered[whole[some] + k] = True
    out["n_repeat_words"] = np.bincount(row[covered], minlength=texts.rows)
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of ``p`` to ``q``; empty rows get 0."""
    total = p.sum(axis=1, keepdims=True)
    p = p / np.maximum(total, 1)
    q = q / max(q.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 0.0)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Both histograms of every language in ``COMMON_WORDS``, over all of its documents.

    Tasks add up histograms per batch, so one short row per batch and language is
    shuffled and at most one row per listed language reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lo, hi, texts in text_slices(batch.column(0)):
                both = np.hstack(histograms(texts))
                for name in set(langs[lo:hi]):
                    totals[name] = totals.get(name, 0) + both[langs[lo:hi] == name].sum(axis=0)
        rows = [(name, i, int(v)) for name, counts in totals.items() for i, v in enumerate(counts) if v]
        columns = list(zip(*rows)) if rows else [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            names=["lang", "slot", "n"],
        )

    listed = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isin(*COMMON_WORDS))
    totals = listed.mapInArrow(sums, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    references: dict[str, np.ndarray] = {}
    for r in totals.collect():
        references.setdefault(r.lang, np.zeros(KINDS + N_COMMON + 1))[r.slot] = r.n
    return {name: (both[:KINDS], both[KINDS:]) for name, both in sorted(references.items())}


FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, kind_distance double, word_distance double"
)


def quality_judge(references: dict[str, tuple[np.ndarray, np.ndarray]]) -> Judge:
    """A function from texts to base counts, distances and the verdict ``kept``."""
    names = np.array([*references, None], dtype=object)

    def judge(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
        out = base_counts(texts)
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        kinds, words = histograms(texts)
        nearest, kind, word = np.full(texts.rows, -1), np.zeros(texts.rows), np.zeros(texts.rows)
        if references:
            by_kind = np.array([js_distance(kinds, ref[0]) for ref in references.values()])
            by_word = np.array([js_distance(words, ref[1]) for ref in references.values()])
            nearest = np.argmin(by_kind + by_word, axis=0)
            kind, word = by_kind[nearest, np.arange(texts.rows)], by_word[nearest, np.arange(texts.rows)]
        strange = (kind > MAX_KIND_DISTANCE) & (kinds.sum(axis=1) >= MIN_CHARS)
        strange |= (word > MAX_WORD_DISTANCE) & (out["n_words"] >= MIN_COMMON_WORDS)
        return out | {
            "base_failed": failed, "kept": ~failed & ~strange,
            "nearest_lang": pa.array(names[nearest], pa.string()), "kind_distance": kind, "word_distance": word,
        }

    return lambda column: joined_slices(column, judge)


def _by_reference(docs: DataFrame, text: str, lang: str, judged: Callable[[DataFrame, Judge], DataFrame]) -> DataFrame:
    """``judged`` with the language references, and without them for languages that have none."""
    listed = F.col(lang).isNull() | F.col(lang).isin(*COMMON_WORDS)
    return judged(docs.where(listed), quality_judge(language_references(docs, text, lang))).union(judged(docs.where(~listed), quality_judge({})))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document with base counts, distances and the verdict ``kept``.

    NULL and empty texts have no words and fail the base rules.  Repeated rows are
    judged one by one.  Documents in a language outside ``COMMON_WORDS`` meet only the base
    rules, as do all where no document is in one of these.
    """
    return _by_reference(docs, text, lang, lambda part, judge: report(part, judge, FIELDS, doc_id, text))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents, with all their columns, whose verdict is ``kept``."""
    return _by_reference(docs, text, lang, lambda part, judge: keep_rows(part, judge, "kept", text))
