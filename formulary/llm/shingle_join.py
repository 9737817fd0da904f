"""Documents whose sets of word shingles are nearly equal, joined with signature trees.

All sets are sorted in one order, with common shingles last.  A shingle that only one of two sets has
parts at most two pairs of neighbours there.  So sets of a given Jaccard similarity keep most pairs of
neighbours in common, and must share one of their first; how many are looked at follows from the
set's size.  Hardly any two other texts have such a pair by chance.  Sets that share one, directly or
over others, form a candidate group.  This step loses no pair.

A group's documents are sent once to a task, which joins them exactly.  It builds a tree whose
leaves are the sets and whose nodes hold the OR of their bitmaps and the range of their sizes.  Two
walks through the tree go down side by side and leave out every pair of nodes that cannot hold sets
with enough in common.  Pairs of sets that are left are compared in full, unless links found earlier
join them already.  Groups too large for a task are cut into blocks, and every two blocks of similar
set sizes are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.components import connected_components
from formulary.llm.storage import stored
from formulary.llm.words import NOT_SPACE, Texts, mix, text_slices

SHINGLE_WORDS = 4
MIN_PERCENT = 85
SLICE_BYTES = 1 << 20
#: The most common shingles, which come last in the order of all shingles; others are in order of their hash.
COMMON_SHINGLES = 1 << 17
#: Shingles that the sets of one block hold together.
BLOCK_SHINGLES = 1 << 21
#: Nodes below a node of the tree.
FANOUT = 8

_NEXT = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: Texts, words_each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order: text, hash, and the number for each text.

    A text of fewer words has all of them as its only shingle; without words it has none.
    """
    starts, ends = texts.spans(NOT_SPACE[texts.data])
    words, row = texts.hashes(starts, ends), texts.row_of(starts)
    first = np.searchsorted(row, np.arange(texts.rows + 1))
    n_words = np.diff(first)
    rows, hashes, run = [], [], words
    for k in range(1, words_each + 1):
        if k > 1:
            run = mix(run[:-1] * _NEXT + words[k - 1 :]) + np.uint64(k)
        at = first[:-1][n_words == k] if k < words_each else np.flatnonzero(row[k - 1 :] == row[: max(0, len(row) - k + 1)])
        rows.append(row[at])
        hashes.append(run[at])
    row, shingle = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return row[new], shingle[new], np.bincount(row[new], minlength=texts.rows)


def _set_ids(row: np.ndarray, shingle: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingle), dtype=np.uint64)))
    ends = np.cumsum(n)
    return mix(total[ends] - total[ends - n] + n.astype(np.uint64)).view(np.int64)


def _summaries(words_each: int):
    """A row for every document, and rows for the shingles that several texts of a slice have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in text_slices(batch.column(1), lower=True, slice_bytes=SLICE_BYTES):
                row, shingle, n = shingle_sets(texts, words_each)
                common, count = np.unique(shingle, return_counts=True)
                common, count = common[count > 1], count[count > 1]
                none, ids = len(common), batch.column(0).slice(lo, hi - lo)
                columns = [
                    pa.concat_arrays([ids, pa.nulls(none, ids.type)]),
                    pa.concat_arrays([pa.array(n), pa.array(count)]),
                    pa.concat_arrays([pa.array(_set_ids(row, shingle, n)), pa.nulls(none, pa.int64())]),
                    pa.concat_arrays([pa.nulls(hi - lo, pa.int64()), pa.array(common.view(np.int64))]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "set_id", "shingle"])

    return run


def _first_pairs(words_each: int, percent: int, common: np.ndarray):
    """The first pairs of neighbouring shingles of each set, as far as similar sets must share one.

    With a similarity of t, two sets of which one has n shingles have all but 2 (1 - t) n of its n - 1
    pairs in common.  ``common`` holds the common shingles, most common first.  Of the sets in a slice
    that share a pair, one stands for all in the shuffle; links from the others to it are given at once,
    in rows without a ``pair``.
    """
    place = np.argsort(common)
    ordered = common[place]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0), lower=True, slice_bytes=SLICE_BYTES):
                row, shingle, n = shingle_sets(texts, words_each)
                sets, some = np.unique(_set_ids(row, shingle, n), return_index=True)
                chosen = np.full(texts.rows, False)
                chosen[some] = True
                row, shingle = row[chosen[row]], shingle[chosen[row]]
                rank = shingle >> np.uint64(1)
                if len(ordered):
                    near = np.minimum(np.searchsorted(ordered, shingle), len(ordered) - 1)
                    is_common = ordered[near] == shingle
                    rank[is_common] = np.uint64((1 << 64) - 1) - place[near[is_common]].astype(np.uint64)
                order = np.lexsort((rank, row))
                row, shingle = row[order], shingle[order]
                at = np.arange(len(row)) - np.searchsorted(row, np.arange(texts.rows))[row]
                first = np.flatnonzero((at <= (2 * (100 - percent) * n // 100)[row]) & (at + 1 < n[row]))
                own = np.empty(texts.rows, dtype=np.int64)
                own[some] = sets
                key, member = mix(shingle[first] * _NEXT + shingle[first + 1]), own[row[first]]
                order = np.lexsort((member, key))
                key, member = key[order].view(np.int64), member[order]
                heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(key)), bool), key[1:] != key[:-1])))
                head = np.repeat(member[heads], np.diff(np.append(heads, len(key))))
                links = np.unique(np.stack((member, head), axis=1)[member != head], axis=0)
                columns = [
                    pa.concat_arrays([pa.array(key[heads]), pa.nulls(len(links), pa.int64())]),
                    pa.array(np.concatenate((member[heads], links[:, 0]))),
                    pa.concat_arrays([pa.nulls(len(heads), pa.int64()), pa.array(links[:, 1])]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["pair", "a", "b"])

    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of each pair of shingles, sorted by it, to the first of them."""
    last, hub = None, None
    for batch in batches:
        key, member = (column.to_numpy() for column in batch.columns)
        if not len(key):
            continue
        new = np.concatenate(([key[0] != last], key[1:] != key[:-1]))
        heads = np.concatenate(([hub or 0], member[new]))
        head = heads[np.cumsum(new)]
        last, hub = key[-1], head[-1]
        other = head != member
        yield pa.RecordBatch.from_arrays([pa.array(member[other]), pa.array(head[other])], names=["a", "b"])


class SignatureTree:
    """Sets as leaves, in order of size; every node has the OR of its bitmaps and its range of sizes."""

    def __init__(self, row: np.ndarray, item: np.ndarray, sizes: np.ndarray):
        """``row`` and ``item`` list the items of every set, ``sizes`` their numbers."""
        bits = max(512, 1 << int(2 * sizes.max()).bit_length())
        flags = np.zeros((len(sizes), bits // 64), dtype=np.uint64)
        spread = mix(item.astype(np.uint64))
        np.bitwise_or.at(flags, (row, (spread >> np.uint64(6)).astype(np.int64) % (bits // 64)), np.uint64(1) << (spread & np.uint64(63)))
        # Items that share a bit with another of their set: so many more than its bits may a set have in common.
        hidden = sizes - np.bitwise_count(flags).sum(axis=1, dtype=np.int64)
        self.levels = [(flags, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            flags, least, most, hidden = self.levels[-1]
            heads = np.arange(0, len(least), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(flags, heads), np.minimum.reduceat(least, heads), np.maximum.reduceat(most, heads), np.maximum.reduceat(hidden, heads)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether two nodes may hold sets that are similar enough."""
        flags, least, most, hidden = self.levels[level]
        common = np.bitwise_count(flags[a] & flags[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        common = np.minimum(common, np.minimum(most[a], most[b]))
        return (100 + percent) * common >= percent * (least[a] + least[b])

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different leaves that bitmaps and sizes allow, some at a time."""
        at_once = max(1, (1 << 21) // self.levels[0][0].shape[1])
        top = len(self.levels) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            if len(a) > at_once:
                todo += [(level, a[lo : lo + at_once], b[lo : lo + at_once]) for lo in range(0, len(a), at_once)]
                continue
            keep = self._possible(level, a, b, percent)
            a, b = a[keep], b[keep]
            if not level:
                yield a[a != b], b[a != b]
            elif len(a):
                below = np.arange(FANOUT)
                left = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(below, FANOUT), len(a))
                right = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(below, FANOUT * len(b))
                real = (left <= right) & (right < len(self.levels[level - 1][1]))
                todo.append((level - 1, left[real], right[real]))


def similar_sets(row: np.ndarray, item: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which similar pairs connect; items are numbers from zero."""
    begin = np.cumsum(sizes) - sizes
    mark = np.zeros(int(item.max()) + 1, dtype=bool)
    root, links = list(range(len(sizes))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in SignatureTree(row, item, sizes).candidates(percent):
        order = np.argsort(a, kind="stable")
        marked = None
        for i, j in zip(a[order].tolist(), b[order].tolist()):
            if top(i) == top(j):
                continue
            if marked != i:
                if marked is not None:
                    mark[item[begin[marked] : begin[marked] + sizes[marked]]] = False
                mark[item[begin[i] : begin[i] + sizes[i]]] = True
                marked = i
            common = int(np.count_nonzero(mark[item[begin[j] : begin[j] + sizes[j]]]))
            if 100 * common >= percent * int(sizes[i] + sizes[j] - common):
                root[top(i)] = top(j)
                links.append((i, j))
        if marked is not None:
            mark[item[begin[marked] : begin[marked] + sizes[marked]]] = False
    return links


def _join_block(words_each: int, percent: int):
    def run(_key: tuple, docs: pa.Table) -> pa.Table:
        wanted = docs.column("set_id").to_numpy()
        rows, hashes, sizes, ids, seen = [], [], [], [], set()
        for lo, hi, texts in text_slices(docs.column("text"), lower=True, slice_bytes=SLICE_BYTES):
            row, shingle, n = shingle_sets(texts, words_each)
            own = _set_ids(row, shingle, n)
            # Ids may repeat, with other texts; and a set is needed once.
            new = np.array([s == w and not (s in seen or seen.add(s)) for s, w in zip(own.tolist(), wanted[lo:hi].tolist())])
            number = np.cumsum(new) - 1 + len(ids)
            rows.append(number[row[new[row]]])
            hashes.append(shingle[new[row]])
            sizes.append(n[new])
            ids += own[new].tolist()
        links: list[tuple[int, int]] = []
        if len(ids) > 1:
            row, n = np.concatenate(rows), np.concatenate(sizes)
            item = np.unique(np.concatenate(hashes), return_inverse=True)[1]
            order = np.argsort(n, kind="stable")
            place = np.argsort(order)
            by_size = np.argsort(place[row], kind="stable")
            links = [(ids[order[i]], ids[order[j]]) for i, j in similar_sets(place[row][by_size], item[by_size], n[order], percent)]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deal the sets of each group to ``unit``s so that all pairs of similar size meet in one.

    ``members`` has (set_id, n, root) and more.  A group that fits is one unit.  A larger one is cut by set size, so
    that similar sets are in the same class or in neighbouring ones, and each class into blocks.
    """
    ratio = math.log(1 / (percent / 100 - 0.001))
    classed = members.withColumn("class", F.floor(F.log(F.col("n")) / ratio))
    sums = classed.groupBy("root", "class").agg(F.sum("n").alias("size"))
    whole = sums.groupBy("root").agg((F.sum("size") <= BLOCK_SHINGLES).alias("fits"))
    parts = sums.join(whole, "root").select("root", "class", "fits", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("parts"))
    shifts = F.when(F.col("fits"), F.array(F.lit(0))).otherwise(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    meets = parts.select("root", "class", "fits", F.col("parts").alias("own_parts"), F.explode(shifts).alias("shift")).join(
        parts.select("root", F.col("class").alias("other"), F.col("parts").alias("other_parts")), "root"
    ).where(F.col("other") == F.col("class") + F.col("shift"))
    dealt = classed.join(meets, ["root", "class"])
    own, other = F.struct("class", F.pmod("set_id", "own_parts").alias("part")), F.struct(F.col("other").alias("class"), F.col("part"))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("fits"), F.lit(0)).otherwise(F.col("other_parts") - 1))))
    unit = F.when(~F.col("fits"), F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return dealt.withColumn("unit", F.xxhash64("root", unit))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: the size of its shingle set and the smallest id that links lead to.

    Documents are linked if the Jaccard similarity of their sets of distinct ``shingle_words``-word
    shingles is ``percent`` or more.  Letters A to Z are lower-cased; words end at ASCII white space.

    NULL texts and texts without words have an empty set and no links.  Documents of equal sets are
    compared once.  Repeated ids keep a row each; a NULL id is the smallest only where there is no
    other.  Texts of any length are read whole, and an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    summary = stored(rows.mapInArrow(_summaries(shingle_words), f"doc_id {kind}, n long, set_id long, shingle long"), "shingle_sets")
    sets = summary.where("shingle IS NULL").drop("shingle")
    often = summary.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = often.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow().column(0).to_numpy().view(np.uint64)

    firsts = stored(rows.select("text").mapInArrow(_first_pairs(shingle_words, percent, common), "pair long, a long, b long"), "first_pairs")
    stars = firsts.where("pair IS NOT NULL").select("pair", "a").repartition("pair").sortWithinPartitions("pair", "a").mapInArrow(_stars, "a long, b long")
    groups = connected_components(stars.union(firsts.where("pair IS NULL").select("a", "b"))).withColumnRenamed("node", "set_id")
    groups = groups.union(groups.select("root", "root").distinct())

    known = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    units = _blocks(stored(groups.join(known, "set_id"), "groups"), percent).select("unit", "set_id", F.col("doc_id").alias("known_id"))
    # Stored first, so that its size is known when Spark chooses how to join it with the texts.
    units = stored(units, "units")
    texts = rows.join(units, F.col("doc_id").eqNullSafe(F.col("known_id"))).select("unit", "set_id", "text")
    links = texts.groupBy("unit").applyInArrow(_join_block(shingle_words, percent), "a long, b long")

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    rooted = known.join(roots, "set_id", "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("set_id", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(named, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
