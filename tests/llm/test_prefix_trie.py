"""The conversation trie against a plain dictionary of prefixes, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from formulary.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_trie(rows, group_size):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {}
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 9 if group_size > 1 else 0
        rebuilt[c] = tuple(own.get(c - c % group_size, [])[:h] + ts[h:])
    members = defaultdict(list)
    for c, ts in rebuilt.items():
        for d in range(len(ts) + 1):
            members[ts[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns():
    rng = random.Random(5)
    texts = ["hello", "héllo", "", None, "why?", "because"]
    rows = []
    for c in rng.sample(range(1, 400), 150):
        if c % 3 == 0:  # one very common conversation
            rows += [(c, t, "user", "hi") for t in range(4)]
        else:
            rows += [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for t in range(rng.randint(1, 7))]
    rows += [(2000, None, "user", "first"), (2000, 0, "user", "second"), (2001, 5, "user", "x" * 30_000), (2001, 5, "user", "x" * 30_000)]
    rng.shuffle(rows)
    return [(*r, "extra") for r in rows]


@pytest.mark.parametrize("group_size", [1, 5])
@pytest.mark.parametrize("large", [1_000, 12])
def test_trie_equals_plain_prefixes(spark, monkeypatch, group_size, large):
    monkeypatch.setattr(pt, "LARGE_NODE", large)  # the lower limit splits common openings off
    monkeypatch.setattr(pt, "SHARD_ROWS", 200)
    rows = made_up_turns()
    got = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA), group_size)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_trie(rows, group_size)


def test_empty_table_has_no_nodes(spark):
    assert pt.prefix_trie(spark.createDataFrame([(None, 1, "user", "no id", "")], SCHEMA)).count() == 0


def test_slot_table_is_minimal_and_knows_its_digests():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, (5_000, 2))
    table = pt.SlotTable(np.append(keys[:, 0], keys[:99, 0]), np.append(keys[:, 1], keys[:99, 1]))
    assert sorted(table.slots(keys[:, 0], keys[:, 1])) == list(range(5_000))
    assert (table.slots(keys[:, 0], keys[:, 1] + 1) == -1).all()
