"""Trie of the turn sequences that conversations start with, to see what shared openings save.

Every distinct sequence of first turns is a node, named by a 128-bit digest chained from turn to
turn.  Subtrees are dealt to shards.  A shard gives each of its digests a slot by a minimal perfect
hash, checks the digest kept in the slot at every lookup, scatters counts into flat arrays and adds
them up through an array of parent slots, deepest nodes first.

A node that very many conversations pass (a common greeting, a group of copies) would gather its
whole subtree in one shard.  Such nodes are counted by a grouped sum, which combines rows before
the shuffle, and form a small table of their own; the subtrees below them go to different shards.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.storage import stored
from formulary.llm.words import mix

#: A node that more conversations than this pass is counted by a grouped sum.
LARGE_NODE = 1_000
#: No more nodes than ten times this number are counted so; with very many turns the limit above rises.
LARGE_NODES = 5_000
#: Rows that a shard holds on average.
SHARD_ROWS = 1 << 16
ROOT = bytes(16)
#: The longest opening that one conversation takes from another.
LONGEST_OPENING = 8

_PATH = "hi long, lo long, up_hi long, up_lo long, depth int, n_bytes long, conv_id long, ends boolean"
_NODE = "hi long, lo long, up_hi long, up_lo long, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def digested_turns(convs: DataFrame, group_size: int) -> DataFrame:
    """One narrow row per turn: a digest of role and text instead of both, and the text's size."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return convs.select(
        (F.col("conv_id") - F.col("conv_id") % group_size).alias("home"),
        "conv_id",
        "turn",
        F.unhex(F.substring(F.sha2(content.cast("binary"), 256), 1, 32)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def _digests(column: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(column), dtype=np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _path_rows(large: frozenset[bytes]):
    """Walk through sorted turns and give a row for every node that a conversation passes.

    With ``large`` nodes given, those are left out but for conversations that end there, and every
    row names the first node below them (``top``), whose subtree stays together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        home = conv = None
        opening: list[tuple[bytes, int]] = []
        node, up, top, depth, size, taken, seen = ROOT, ROOT, None, 0, 0, 0, 0

        def passed(ends: bool) -> None:
            nonlocal top
            if node in large:
                if ends:
                    rows.append((node, up, ROOT, depth, size, conv, True))
            else:
                top = top or node
                rows.append((node, up, top, depth, size, conv, ends))

        for batch in batches:
            for at, c, digest, n in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if c != conv or at != home:
                    if conv is not None:
                        passed(True)
                    if at != home:
                        home, opening = at, []
                    conv, node, up, top, depth, size, seen = c, hashlib.blake2b(b"root", digest_size=16).digest(), ROOT, None, 0, 0, 0
                    taken = 0 if c == home else zlib.crc32(str(c).encode()) % (LONGEST_OPENING + 1)
                    for d, m in opening[:taken]:
                        passed(False)
                        node, up, depth, size = hashlib.blake2b(node + d, digest_size=16).digest(), node, depth + 1, m
                if c == home and len(opening) < LONGEST_OPENING:
                    opening.append((digest, n))
                if seen >= taken:
                    passed(False)
                    node, up, depth, size = hashlib.blake2b(node + digest, digest_size=16).digest(), node, depth + 1, n
                seen += 1
            yield _path_batch(rows)
            rows.clear()
        if conv is not None:
            passed(True)
            yield _path_batch(rows)

    return run


def _path_batch(rows: list[tuple]) -> pa.RecordBatch:
    node, up, top, depth, size, conv, ends = zip(*rows) if rows else [()] * 7
    (hi, lo), (up_hi, up_lo) = _digests(node), _digests(up)
    numbers = pa.array(depth, pa.int32()), pa.array(size, pa.int64()), pa.array(conv, pa.int64()), pa.array(ends, pa.bool_())
    columns = [pa.array(hi), pa.array(lo), pa.array(up_hi), pa.array(up_lo), *numbers, pa.array(_digests(top)[0])]
    return pa.RecordBatch.from_arrays(columns, names=["hi", "lo", "up_hi", "up_lo", "depth", "n_bytes", "conv_id", "ends", "top"])


class SlotTable:
    """A minimal perfect hash from distinct digests to the slots 0 to n - 1.

    On each level the digests that have a place to themselves take it; the rest go on to the next
    level.  A slot keeps its digest, so that digests outside the table are told apart.
    """

    def __init__(self, hi: np.ndarray, lo: np.ndarray):
        order = np.lexsort((lo, hi))
        new = np.ones(len(hi), dtype=bool)
        new[1:] = (np.diff(hi[order]) != 0) | (np.diff(lo[order]) != 0)
        left_hi, left_lo = hi[order][new], lo[order][new]
        self.levels: list[np.ndarray] = []
        self.hi, self.lo = np.empty_like(left_hi), np.empty_like(left_lo)
        done = 0
        while len(left_hi):
            place = self._place(left_hi, left_lo, len(self.levels), 2 * len(left_hi))
            alone = np.bincount(place, minlength=2 * len(left_hi))[place] == 1
            slot = np.full(2 * len(left_hi), -1, dtype=np.int64)
            slot[np.sort(place[alone])] = done + np.arange(alone.sum())
            self.hi[slot[place[alone]]], self.lo[slot[place[alone]]] = left_hi[alone], left_lo[alone]
            self.levels.append(slot)
            done += int(alone.sum())
            left_hi, left_lo = left_hi[~alone], left_lo[~alone]

    @staticmethod
    def _place(hi: np.ndarray, lo: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(2 * level + 1)
        return ((mix(hi.view(np.uint64) + seed) ^ mix(lo.view(np.uint64) - seed)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.hi)

    def slots(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 if the table does not hold it."""
        found = np.full(len(hi), -1, dtype=np.int64)
        left = np.arange(len(hi))
        for level, slot in enumerate(self.levels):
            found[left] = slot[self._place(hi[left], lo[left], level, len(slot))]
            left = left[found[left] < 0]
        known = np.flatnonzero(found >= 0)
        wrong = (self.hi[found[known]] != hi[known]) | (self.lo[found[known]] != lo[known])
        found[known[wrong]] = -1
        return found


def _ends_hashes(slot: np.ndarray, conv: np.ndarray, n: int) -> list[str]:
    """For each slot the SHA-256 of its conversations' ids, ascending and joined by commas."""
    out = [hashlib.sha256(b"").hexdigest()] * n
    order = np.lexsort((conv, slot))
    slot, conv = slot[order], conv[order].tolist()
    heads = np.flatnonzero(np.diff(slot, prepend=-1)).tolist()
    for lo, hi in zip(heads, [*heads[1:], len(conv)]):
        out[int(slot[lo])] = hashlib.sha256(",".join(map(str, conv[lo:hi])).encode()).hexdigest()
    return out


def _tally(_key: tuple, rows: pa.Table) -> pa.Table:
    """The nodes of a shard with the sums of their subtrees.

    Rows add ``n_convs`` members and, for what lies in other shards, children, leaves and savings below.
    """
    c = {name: rows.column(name).to_numpy() for name in rows.column_names}
    table = SlotTable(c["hi"], c["lo"])
    slot, n = table.slots(c["hi"], c["lo"]), len(table)
    n_convs, children, leaves, saved = (np.zeros(n, dtype=np.int64) for _ in range(4))
    for total, name in ((n_convs, "n_convs"), (children, "children"), (leaves, "leaves"), (saved, "saved")):
        np.add.at(total, slot, c[name])
    depth, size, up_hi, up_lo = (np.empty(n, dtype=np.int64) for _ in range(4))
    own = np.flatnonzero(c["n_convs"] > 0)
    for value, name in ((depth, "depth"), (size, "n_bytes"), (up_hi, "up_hi"), (up_lo, "up_lo")):
        value[slot[own]] = c[name][own]
    conv = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(conv, slot[own], c["conv_id"][own])
    parent = table.slots(up_hi, up_lo)
    inside = parent >= 0
    np.add.at(children, parent[inside], 1)
    leaves += children == 0
    saved += (n_convs - 1) * size
    order = np.argsort(-depth, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        at = at[inside[at]]
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])
    ends = np.flatnonzero(c["ends"].astype(bool))
    above = pa.array(np.where(inside, conv[parent], 0), mask=~inside)
    return pa.table(
        [table.hi, table.lo, up_hi, up_lo, conv, depth.astype(np.int32), above, n_convs, children, leaves, saved, _ends_hashes(slot[ends], c["conv_id"][ends], n)],
        names=["hi", "lo", "up_hi", "up_lo", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"],
    )


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node in a batch of sorted rows to one text."""
    for batch in batches:
        hi, lo, conv = (column.to_numpy() for column in batch.columns)
        heads = np.flatnonzero((np.diff(hi, prepend=hi[:1] - 1) != 0) | (np.diff(lo, prepend=lo[:1] - 1) != 0))
        ids = [",".join(map(str, part.tolist())) for part in np.split(conv, heads[1:])] if len(conv) else []
        yield pa.RecordBatch.from_arrays([pa.array(hi[heads]), pa.array(lo[heads]), pa.array(conv[heads]), pa.array(ids, pa.string())], names=["hi", "lo", "first", "ids"])


def _long_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all id texts of each node, read in order; only the hash so far is kept."""
    now, state = None, hashlib.sha256()

    def done(node: tuple[int, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], names=["hi", "lo", "long_sha256"])

    for batch in batches:
        for hi, lo, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if now != (hi, lo):
                if now is not None:
                    yield done(now)
                now, state = (hi, lo), hashlib.sha256()
                state.update(ids.encode())
            else:
                state.update(b"," + ids.encode())
    if now is not None:
        yield done(now)


def prefix_trie(convs: DataFrame, group_size: int = 1) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``convs`` has one row per turn: long ``conv_id`` and ``turn``, strings ``role`` and ``text``; other
    columns are ignored.  With a ``group_size`` above one, a conversation takes up to
    ``LONGEST_OPENING`` first turns from the first of its group of neighbouring ids in place of its
    own; how many depends on its id.

    ``conv_id`` is the smallest conversation that starts with the sequence and, with ``depth``, names
    the node.  ``saved_tokens`` adds up, over the node's subtree, the bytes of texts that are shared.
    ``ends_sha256`` lists the conversations that have no further turn.

    Turns without a number come first; turns of one number are ordered by their content's digest, and
    repeated rows count as turns of their own.  NULL roles and texts are empty, rows without a
    ``conv_id`` are left out, an empty table has no nodes.  Texts are replaced by digests at once, so
    their length does not matter; a conversation's nodes must fit into a task, at some 100 bytes a turn.
    """
    turns = stored(digested_turns(convs.where("conv_id IS NOT NULL"), group_size), "turns")
    n_turns = turns.count()
    order = [F.col("home"), F.col("conv_id") != F.col("home"), F.col("conv_id"), F.col("turn"), F.col("digest")]
    in_order = turns.repartition("home").sortWithinPartitions(*order).select("home", "conv_id", "digest", "n_bytes")

    limit = max(LARGE_NODE, n_turns // LARGE_NODES)
    passed = in_order.mapInArrow(_path_rows(frozenset()), f"{_PATH}, top long")
    any_of = [F.max(name).alias(name) for name in ("up_hi", "up_lo", "depth", "n_bytes")]
    large = passed.groupBy("hi", "lo").agg(*any_of, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where(F.col("n_convs") > limit)
    large = stored(large, "large_nodes")
    digests = frozenset(np.array([r.hi, r.lo]).tobytes() for r in large.select("hi", "lo").collect())

    paths = stored(in_order.mapInArrow(_path_rows(digests), f"{_PATH}, top long"), "paths")
    nothing_below = [F.lit(0).cast("long").alias(name) for name in ("children", "leaves", "saved")]
    shard = F.pmod(F.col("top"), F.lit(n_turns // SHARD_ROWS + 1)).alias("shard")
    small = paths.where("top != 0").select(shard, *paths.columns[:-1], F.lit(1).cast("long").alias("n_convs"), *nothing_below)
    nodes = small.groupBy("shard").applyInArrow(_tally, _NODE)
    if not digests:
        return nodes.select(*RESULT)

    nodes = stored(nodes, "nodes")
    tops = nodes.where("parent_conv_id IS NULL AND depth > 0").groupBy(F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo"))
    below = tops.agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    counted = large.withColumn("ends", F.lit(False)).select("*", *nothing_below).unionByName(below.withColumn("ends", F.lit(False)), allowMissingColumns=True)
    counted = counted.fillna(0).withColumn("shard", F.lit(0))
    upper = stored(counted.groupBy("shard").applyInArrow(_tally, _NODE), "upper_nodes")

    ids = paths.where("top = 0 AND ends").select("hi", "lo", "conv_id")
    ids = ids.repartitionByRange("hi", "lo", "conv_id").sortWithinPartitions("hi", "lo", "conv_id").mapInArrow(_id_lists, "hi long, lo long, first long, ids string")
    ends = ids.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "first").mapInArrow(_long_hashes, "hi long, lo long, long_sha256 string")
    named = upper.join(ends, ["hi", "lo"], "left").withColumn("ends_sha256", F.coalesce("long_sha256", "ends_sha256"))
    parents = upper.select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("upper_conv_id"))
    lower = nodes.join(parents, ["up_hi", "up_lo"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    return named.select(*RESULT).union(lower.select(*RESULT))
