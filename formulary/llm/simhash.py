"""Near-duplicate documents by SimHash fingerprints, linked through shared variants.

Two 64-bit fingerprints differ in at most four bits exactly when some value lies
within two bits of both.  So every fingerprint emits all values within two bits
(its variants), and fingerprints that share a variant are linked.

Shuffling each of the 2,081 variants of a fingerprint as a row would move far more
than the corpus.  Variants are dealt out by their leading bits instead: a fingerprint
goes once to each group that holds any of its variants, and the group's task makes
those variants itself.  A group with too many fingerprints is dealt out again by
further bits, which ends at single variants, each shared by 2,081 fingerprints at
most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.components import connected_components
from formulary.llm.storage import numbered, stored, unused
from formulary.llm.words import NOT_SPACE, Texts, joined_slices, report

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Variants that one group may have to make before it is dealt out by further bits.
GROUP_VARIANTS = 1 << 20
#: Bits by which such a group is dealt out again.
FURTHER_BITS = 12


def fingerprint_slice(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in over half of the shingles' XXH64 (seed 42)."""
    starts, ends = texts.spans(NOT_SPACE[texts.data])
    row, raw = texts.row_of(starts), texts.data.tobytes()
    words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    first = np.searchsorted(row, np.arange(texts.rows + 1))
    out = np.zeros(texts.rows, dtype=np.uint64)
    digest = xxhash.xxh64_digest
    for i in range(texts.rows):
        own = words[first[i] : first[i + 1]]
        if own:
            shingles = zip(*(own[k:] for k in range(shingle_words))) if len(own) >= shingle_words else [own]
            hashes = b"".join([digest(b" ".join(s), 42) for s in shingles])
            total, n = np.zeros(BITS, dtype=np.int64), len(hashes) // 8
            for at in range(0, n, 1 << 16):
                part = np.frombuffer(hashes, dtype=np.uint8)[at * 8 : (at + (1 << 16)) * 8]
                total += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            out[i] = int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")
    return out


def _flips(lo: int, hi: int, most: int) -> list[np.ndarray]:
    """Masks that flip exactly k of the bits lo..hi-1 counted from the top, for k up to ``most``."""
    bits = [1 << (BITS - 1 - i) for i in range(lo, hi)]
    return [np.array([sum(c) for c in combinations(bits, k)], dtype=np.uint64) for k in range(most + 1)]


def _deal_out(lo: int, hi: int):
    """Send each fingerprint to the groups of ``hi`` leading bits that hold its variants.

    Rows hold a group's leading ``lo`` bits, the fingerprint and how many bits may still be flipped.
    """
    flips = _flips(lo, hi, MAX_BITS // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, prints, left = (column.to_numpy() for column in batch.columns)
            start = _start(group, prints, lo)
            for k, masks in enumerate(flips):
                own = np.flatnonzero(left >= k)
                for at in range(0, len(own) if len(masks) else 0, 1 << 13):
                    pick = own[at : at + (1 << 13)]
                    made = (start[pick][:, None] ^ masks[None, :]) >> np.uint64(BITS - hi)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(made.ravel().view(np.int64)), pa.array(np.repeat(prints[pick], len(masks))), pa.array(np.repeat(left[pick] - k, len(masks)).astype(np.int32))],
                        names=["leading", "print", "flips_left"],
                    )

    return run


def _start(group: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """The group's leading bits followed by the fingerprint's own bits."""
    if not bits:
        return prints.view(np.uint64)
    rest = prints.view(np.uint64) & np.uint64((1 << (BITS - bits)) - 1)
    return (group.view(np.uint64) << np.uint64(BITS - bits)) | rest


def links_within(group: np.ndarray, prints: np.ndarray, left: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Make the rest of every variant; link the fingerprints of one variant to the smallest of them."""
    start, variants, owners = _start(group, prints, bits), [], []
    for k, masks in enumerate(_flips(bits, BITS, MAX_BITS // 2)):
        own = np.flatnonzero(left >= k)
        variants.append((start[own][:, None] ^ masks[None, :]).ravel())
        owners.append(np.repeat(prints[own], len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    shared = np.zeros(len(variant), dtype=bool)
    shared[same], shared[same + 1] = True, True
    variant, owner = variant[shared], owner[shared]
    if not len(variant):
        return owner, owner
    heads = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
    least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(owner))))
    pairs = np.unique(np.stack((owner, least), axis=1)[owner != least], axis=0)
    near = np.bitwise_count((pairs[:, 0] ^ pairs[:, 1]).view(np.uint64)) <= MAX_BITS
    return pairs[near, 0], pairs[near, 1]


def _link_groups(bits: int):
    """Links of whole groups, from rows sorted by group; a few groups are worked on at a time."""
    weight = np.array([sum(len(m) for m in _flips(bits, BITS, MAX_BITS // 2)[: k + 1]) for k in range(MAX_BITS // 2 + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        size = 0

        def linked(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            a, b = links_within(*rows, bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            group, prints, left = (column.to_numpy() for column in batch.columns)
            cuts = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
            lo = 0
            for hi in cuts.tolist():
                if kept and size > GROUP_VARIANTS // 2 and kept[-1][0][-1] != group[lo]:
                    yield linked(tuple(np.concatenate(c) for c in zip(*kept)))
                    kept, size = [], 0
                kept.append((group[lo:hi], prints[lo:hi], left[lo:hi]))
                size += int(weight[left[lo:hi]].sum())
                lo = hi
        if kept:
            yield linked(tuple(np.concatenate(c) for c in zip(*kept)))

    return run


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``MAX_BITS`` bits; ``prints`` has distinct longs ``print``.

    Within a group each fingerprint is linked to the smallest that shares a variant
    with it, never to all of them, so links grow with fingerprints and not with pairs.
    """
    n = prints.count()
    per_print = sum(len(m) for m in _flips(0, BITS, MAX_BITS // 2))
    lo, hi = 0, min(BITS, max(6, math.ceil(math.log2(n * per_print / GROUP_VARIANTS + 1)) + 1))
    rows, links = prints.select(F.lit(0).cast("long").alias("leading"), "print", F.lit(MAX_BITS // 2).alias("flips_left")), None
    while True:
        dealt = rows.mapInArrow(_deal_out(lo, hi), "leading long, print long, flips_left int")
        left = [len(m) for m in _flips(hi, BITS, MAX_BITS // 2)]
        work = F.element_at(F.array(*(F.lit(sum(left[: k + 1])) for k in range(len(left)))), F.col("flips_left") + 1)
        large = dealt.groupBy("leading").agg(F.sum(work).alias("work")).where(F.col("work") > GROUP_VARIANTS).select("leading")
        more = hi < BITS and not (large := stored(large, "large_groups")).isEmpty()
        whole = dealt.join(large, "leading", "left_anti") if more else dealt
        found = whole.repartition("leading").sortWithinPartitions("leading").mapInArrow(_link_groups(hi), "a long, b long")
        links = found if links is None else links.union(found)
        if not more:
            return links
        rows, lo, hi = dealt.join(large, "leading", "left_semi"), hi, min(BITS, hi + FURTHER_BITS)


def _components(prints: DataFrame) -> DataFrame:
    """From rows (doc_id, print) the component of every fingerprint: (print, component_id)."""
    first = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(first.select("print")))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("print", "component_id")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``fingerprint`` in hex and ``component_id``, the smallest id it is linked to.

    NULL texts and texts without words have fingerprint zero and are linked like any
    other.  NULL ids never are the smallest id, unless a component has no other.
    """
    prints = stored(_prints(docs, doc_id, text, shingle_words), "document_fingerprints")
    return prints.join(_components(prints), "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _prints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    def judge(texts: Texts) -> dict[str, np.ndarray]:
        return {"print": fingerprint_slice(texts, shingle_words).view(np.int64)}

    return report(docs, lambda column: joined_slices(column, judge, lower=True), "print long", doc_id, text)


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, with all their columns, without near copies: of each component the smallest id stays.

    Rows that repeat an id are told apart by a row number.
    """
    number = unused(docs, "row_number")
    rows = numbered(docs, number)
    prints = stored(_prints(rows, number, text, shingle_words).withColumnRenamed("doc_id", "row"), "document_fingerprints")
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(number).alias("row"))
    ids = rows.select(F.col(number).alias("row"), order.alias("doc_id"))
    kept = _components(prints.join(ids, "row").select("doc_id", "print")).select(F.col("component_id.row").alias(number)).distinct()
    return rows.join(kept, number, "left_semi").select(*docs.columns)
