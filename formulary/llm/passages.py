"""Remove passages that repeat across documents, found by runs of words they share.

A repeated passage may start in the middle of a line, so texts are read as runs of
``RUN_WORDS`` words, one from each word on.  Of any ``REACH`` neighbouring runs the one with
the smallest hash is looked up in all texts.  The choice depends on these runs alone, so
wording that two texts share has the same chosen runs in both, and wherever
``RUN_WORDS + REACH - 1`` words are equal there is at least one.  Of the texts with a run, the first
keeps it.  Chosen runs that touch or overlap cover equal wording without a gap.

Near repeats differ in some words, which leaves a gap between the runs on both sides.  The words in
the gap are compared with those in the text that keeps a side, and the sides are joined if
the exact Jaccard similarity of the five-word shingles of the whole passage is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.storage import numbered, stored, unused
from formulary.llm.words import NOT_SPACE, Texts, mix, step_powers, text_slices

RUN_WORDS = 12
REACH = 8
PASSAGE_WORDS = 28
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Two words changed close to each other leave no more than this between chosen runs.
GAP_WORDS = 2 * (RUN_WORDS + REACH)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hash of the five words from each position on, as far as there are five."""
    total = words[: max(0, len(words) - SHINGLE_WORDS + 1)]
    for k in range(1, SHINGLE_WORDS):
        total = mix(total + words[k : len(words) - SHINGLE_WORDS + 1 + k])
    return total


def chosen_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Row, first word and hash of the chosen runs, and where the row has the same run first."""
    starts, ends = texts.spans(NOT_SPACE[texts.data])
    words, row = texts.hashes(starts, ends), texts.row_of(starts)
    first_word = np.searchsorted(row, np.arange(texts.rows))
    power, unpower = step_powers(len(words) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)], dtype=np.uint64)))
    at = np.flatnonzero(row[RUN_WORDS - 1 :] == row[: max(0, len(row) - RUN_WORDS + 1)])
    run, row = mix((total[at + RUN_WORDS] - total[at]) * unpower[at]), row[at]
    # How many neighbours on each side are larger, up to the first that is not; of equal runs the last counts as smallest.
    larger = np.ones(len(run), dtype=np.int8)
    before, after = np.ones(len(run), dtype=bool), np.ones(len(run), dtype=bool)
    for k in range(1, REACH):
        same = row[k:] == row[:-k]
        before[:k] = after[-k:] = False
        before[k:] &= same & (run[:-k] >= run[k:])
        after[:-k] &= same & (run[k:] > run[:-k])
        larger += before
        larger += after
    pick = np.flatnonzero(larger >= REACH)
    run, row, first = run[pick], row[pick], at[pick] - first_word[row[pick]]
    _, earliest, group = np.unique(mix(run + row.astype(np.uint64)), return_index=True, return_inverse=True)
    return row, first, run, first[earliest[group]]


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column(1)):
            row, first, run, home = chosen_runs(texts)
            ids = batch.column(0).to_numpy()[lo:hi][row]
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(ids), pa.array(first.astype(np.int32)), pa.array(home.astype(np.int32))], names=["run", "row", "first", "home"])


_PIECE = "first int, n int, kept_row long, kept_first int"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the runs of a row that follow each other in the text that keeps them as well."""
    for batch in batches:
        runs = batch.column(1)
        first, kept_row, kept_first = (c.to_numpy() for c in runs.flatten().flatten())
        row = np.repeat(batch.column(0).to_numpy(), runs.value_lengths().to_numpy())
        follows = (row[1:] == row[:-1]) & (kept_row[1:] == kept_row[:-1]) & (np.diff(first) == np.diff(kept_first)) & (np.diff(first) <= RUN_WORDS)
        head = np.flatnonzero(np.concatenate(([True], ~follows)))
        last = np.append(head[1:], len(first)) - 1
        n = first[last] - first[head] + RUN_WORDS
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (row[head], first[head], n, kept_row[head], kept_first[head])], names=["row", "first", "n", "kept_row", "kept_first"])


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches to compare: each gap of a row, with ``SHINGLE_WORDS - 1`` words on both sides, and its likely counterparts."""
    edge = SHINGLE_WORDS - 1
    for batch in batches:
        out = []
        for row, pieces in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            end, left = None, None
            for p in pieces:
                if end is not None and 0 < p["first"] - end <= GAP_WORDS:
                    size = p["first"] - end
                    other = left["kept_first"] + left["n"]
                    between = p["kept_first"] - other
                    if left["kept_row"] == p["kept_row"] and -edge <= between <= GAP_WORDS:
                        sides = [(p["kept_row"], other, between)]
                    else:
                        sides = [(left["kept_row"], other, size), (p["kept_row"], max(edge, p["kept_first"] - size), size)]
                    out += [(row, end, end - edge, size + 2 * edge, r, f - edge, n + 2 * edge) for r, f, n in sides]
                if end is None or p["first"] + p["n"] > end:
                    end, left = p["first"] + p["n"], p
        columns = list(zip(*out)) if out else [()] * 7
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["row", "gap", "first", "n", "other_row", "other_first", "other_n"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of chosen stretches of each text, as far as the text goes."""
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column(0)):
            starts, ends = texts.spans(NOT_SPACE[texts.data])
            shingles = _shingles(texts.hashes(starts, ends)).astype(np.uint32)
            first_word = np.searchsorted(texts.row_of(starts), np.arange(texts.rows + 1))
            places = batch.column(1).slice(lo, hi - lo)
            content, first, n = places.flatten().flatten()
            own = np.repeat(np.arange(texts.rows), places.value_lengths().to_numpy())
            begin = first_word[own] + first.to_numpy()
            size = np.maximum(np.minimum(n.to_numpy(), first_word[own + 1] - begin) - SHINGLE_WORDS + 1, 0)
            from_begin = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            # Stretch number and shingle share one integer, so that all sets are sorted at once.
            keys = np.unique(np.repeat(np.arange(len(size)), size) << 32 | shingles[np.repeat(begin, size) + from_begin])
            cuts = np.searchsorted(keys >> 32, np.arange(len(size) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([content, sets], names=["content", "shingles"])


def _compared_gaps(rows: DataFrame, by_row: DataFrame) -> DataFrame:
    """For each row its gaps, with the number of shingles that only one of the two texts has there."""
    gaps = by_row.mapInArrow(_gaps, "row long, gap int, first int, n int, other_row long, other_first int, other_n int")
    gaps = stored(gaps.withColumn("content", F.xxhash64("row", "gap", "other_row", "other_first")), "gaps")
    theirs = gaps.select(F.col("other_row").alias("row"), F.struct(F.bitwise_not("content").alias("content"), F.col("other_first").alias("first"), F.col("other_n").alias("n")).alias("place"))
    places = gaps.select("row", F.struct("content", "first", "n").alias("place")).union(theirs).groupBy("row").agg(F.collect_list("place").alias("places"))
    sets = stored(rows.join(places, "row").select("text", "places").mapInArrow(_shingle_sets, "content long, shingles array<int>"), "shingles")
    both = gaps.join(sets, "content").join(sets.select(F.bitwise_not("content").alias("content"), F.col("shingles").alias("theirs")), "content")
    common = F.size(F.array_intersect("shingles", "theirs"))
    counted = both.select("row", F.struct("gap", (F.size("shingles") - common).alias("own"), (F.size("theirs") - common).alias("other")).alias("g"))
    return counted.groupBy("row").agg(F.collect_list("g").alias("gaps"))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join pieces to passages; a row for each passage, and for each of its pieces where it is kept."""
    for batch in batches:
        out = []
        for row, pieces, gaps in zip(*(c.to_pylist() for c in batch.columns)):
            differ: dict[int, tuple[int, int]] = {}
            for g in gaps or ():
                differ[g["gap"]] = min(differ.get(g["gap"], (1 << 30, 0)), (g["own"], g["other"]))
            joined: list[list] = []  # first word, end, shingles that differ here and there, pieces
            for p in pieces:
                first, end = p["first"], p["first"] + p["n"]
                if joined:
                    now = joined[-1]
                    own, other = (0, 0) if first <= now[1] else differ.get(now[1], (1 << 30, 0))
                    own, other = own + now[2], other + now[3]
                    # Up to REACH - 1 equal words on each side may lie outside the chosen runs.
                    size = max(end, now[1]) - now[0] - SHINGLE_WORDS + 1 + 2 * (REACH - 1)
                    if first <= now[1] or size - own >= MIN_SIMILARITY * (size + other):
                        now[1:4] = max(end, now[1]), own, other
                        now[4].append(p)
                        continue
                joined.append([first, end, 0, 0, [p]])
            for first, end, _, _, own_pieces in joined:
                if end - first >= PASSAGE_WORDS:
                    out.append((row, first, end - first, max(own_pieces, key=lambda p: p["n"])["kept_row"]))
                    out += [(p["kept_row"], p["kept_first"], p["n"], p["kept_row"]) for p in own_pieces]
        yield _spans(out)


def _spans(out: list) -> pa.RecordBatch:
    columns = list(zip(*out)) if out else [()] * 4
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["row", "first", "n", "kept_row"])


_SPAN = "row long, first int, n int, kept_row long"


def repeated_passages(rows: DataFrame) -> DataFrame:
    """Passages that occur in several rows: (row, first, n, kept_row), in words from zero.

    ``rows`` has a unique long ``row`` and a string ``text``.  The first row with a passage
    keeps it (``kept_row`` equals ``row``).  NULL, empty and short texts have no
    passages; wording that repeats only within one text is left alone.
    """
    # Made anew for both uses: that is quick, and stored runs would take much disk.
    runs = rows.select("row", "text").mapInArrow(_run_rows, "run long, row long, first int, home int")
    kept = runs.groupBy("run").agg(F.min("row").alias("kept_row"), F.min_by("home", "row").alias("kept_first"), F.max("row").alias("last_row")).where("kept_row != last_row")
    found = runs.drop("home").join(kept.drop("last_row"), "run").where("row != kept_row")
    by_row = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "kept_row", "kept_first"))).alias("runs"))
    pieces = by_row.mapInArrow(_pieces, f"row long, {_PIECE}").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "n", "kept_row", "kept_first"))).alias("pieces"))
    pieces = stored(pieces, "pieces")
    spans = pieces.join(_compared_gaps(rows, pieces), "row", "left").select("row", "pieces", "gaps").mapInArrow(_passages, _SPAN)
    return spans.distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "n", "kept_row"))).alias("spans")).mapInArrow(_joined_spans, _SPAN)


def _joined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The removed spans of a row, and what it keeps outside them, joined where it touches."""
    for batch in batches:
        out: list[tuple] = []
        for row, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            removed = [(s["first"], s["first"] + s["n"]) for s in spans if s["kept_row"] != row]
            out += [(row, s["first"], s["n"], s["kept_row"]) for s in spans if s["kept_row"] != row]
            kept: list[list[int]] = []
            at = 0
            for s in spans:
                if s["kept_row"] != row:
                    continue
                first, end = s["first"], s["first"] + s["n"]
                while at < len(removed) and removed[at][1] <= first:
                    at += 1
                if at < len(removed) and removed[at][0] < end:
                    first, end = (first, removed[at][0]) if removed[at][0] > first else (removed[at][1], end)
                if end - first < RUN_WORDS:  # no more than an edge of a removed passage
                    continue
                if kept and kept[-1][1] >= first:
                    kept[-1][1] = max(kept[-1][1], end)
                else:
                    kept.append([first, end])
            out += [(row, first, end - first, row) for first, end in kept]
        yield _spans(out)


def find_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per repeated passage of a document, with the document that keeps it.

    ``first_word`` counts from zero; ``removed`` is false in the document that keeps the passage.
    """
    rows = numbered(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    found, ids = repeated_passages(rows), rows.select("row", "doc_id")
    kept = ids.select(F.col("row").alias("kept_row"), F.col("doc_id").alias("kept_doc_id"))
    return found.join(ids, "row").join(kept, "kept_row").select(
        "doc_id", F.col("first").alias("first_word"), F.col("n").alias("n_words"), "kept_doc_id", (F.col("row") != F.col("kept_row")).alias("removed")
    )


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with all their columns; passages that an earlier document keeps are cut from the text."""
    number, cuts_in = unused(docs, "row_number"), unused(docs, "cuts")
    rows = numbered(docs, number)
    found = repeated_passages(rows.select(F.col(number).alias("row"), F.col(text).alias("text")))
    cuts = found.where("row != kept_row").groupBy(F.col("row").alias(number)).agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias(cuts_in))
    names = docs.columns
    at = names.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(t, c) if c else t for t, c in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist())]
            columns = [pa.array(texts, batch.schema.field(at).type) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.join(cuts, number, "left").select(*names, cuts_in).mapInArrow(cut, docs.schema)


def _without(text: str, cuts: list[dict[str, int]]) -> str:
    """The text without some runs of words and the white space after them."""
    _, _, texts = next(text_slices(pa.array([text])))
    starts, _ = texts.spans(NOT_SPACE[texts.data])
    starts, raw, out, done = np.append(starts, len(texts.data)), texts.data.tobytes(), [], 0
    for c in cuts:
        out.append(raw[done : starts[c["first"]]])
        done = max(done, int(starts[c["first"] + c["n"]]))
    return b"".join([*out, raw[done:]]).decode()
