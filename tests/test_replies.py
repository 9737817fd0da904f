"""Statements of language-model replies against the aggregates asked for; all replies are made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from formulary.operators.replies import _best_in_order, reply_statements
from formulary.schema import BOX_MAPPING_SCHEMA, DIMENSIONS, EQUATION_CATALOG_SCHEMA

NOW = dt.datetime(2024, 10, 1)
LOOKUP = "SELECT * FROM box_mapping WHERE box_code IN ({})"
A, B, C = LOOKUP.format("'A1', 'A2'"), LOOKUP.format("'B1'"), LOOKUP.format("'C1', 'A1'")
# step, aggregates asked for, reply, and (item, name, status) of each row expected
REPLIES = [
    ("lookup", ["AGG", "BEE", "SEA "], f"Sure.\n\n1. **AGG**\n```sql\n{A};\n```\n\n3. **SEA **\n```sql\n{C}\n```\nBye.", [(1, "AGG", "ok"), (2, "BEE", "left_out"), (3, "SEA ", "ok")]),
    ("lookup", ["AGG", "BEE", "SEA "], f"{B.lower().replace('b1', 'B1')};\n\n{C};", [(1, "AGG", "left_out"), (2, "BEE", "ok"), (3, "SEA ", "ok")]),
    ("lookup", ["AGG", "BEE"], f"-- AGG\n{A.replace(' WHERE', chr(10) + 'WHERE')};\n-- BEE\nSELECT * FROM box_mapping WHERE box_code IN ('B", [(1, "AGG", "ok"), (2, "BEE", "cut_off")]),
    ("lookup", ["AGG", "BEE"], None, [(1, "AGG", "no_reply"), (2, "BEE", "no_reply")]),
    ("lookup", ["AGG"], "Which table do you mean?", [(1, "AGG", "left_out")]),
    ("lookup", ["BEE"], f"{A};\n{B};", [(1, "BEE", "ok"), (None, None, "not_asked")]),
    ("lookup", ["AGG", "BEE"], f"{LOOKUP.format(chr(39) + 'A1' + chr(39))};\n\n{B};", [(1, "AGG", "other_values"), (2, "BEE", "ok")]),
    ("lookup", ["AGG", "AGG"], f"### AGG\n{A};\n### AGG\n{A};", [(1, "AGG", "ok"), (2, "AGG", "ok")]),
    ("lookup", ["NEW"], f"{A};", [(1, "NEW", "other_values")]),
    ("lookup", [], f"{A};", [(None, None, "not_asked")]),
    ("predicate", ["AGG", "BEE"], "SELECT * FROM positions WHERE (MET = 'm2');", [(1, "AGG", "left_out"), (2, "BEE", "ok")]),
    ("predicate", ["AGG"], "SELECT * FROM positions WHERE (MET = 'm2' OR MET = 'm1') AND (BAS = 'x');", [(1, "AGG", "ok")]),
    ("predicate", ["AGG"], "SELECT * FROM positions WHERE (MET = 'm1' OR MET = 'm2') AND", [(1, "AGG", "cut_off")]),
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = [("AGG", "[BX.A1]+[BX.A2]"), ("AGG", "[BX.A2]"), ("BEE", "[BX.B1]"), ("SEA ", "[BX.C1]+[BX.A1]"), (None, "[BX.A1]")]
    catalog = spark.createDataFrame([(i, n, None, e, None, None, "f", NOW) for i, (n, e) in enumerate(lines)], EQUATION_CATALOG_SCHEMA)
    boxes = [("A1", "m1", "x"), ("A2", "m2", "x"), ("B1", "m2", None), ("C1", "m3", None)]
    mapping = [(b, "T", "R", "C", *[{"met": m, "bas": a}.get(d) for d in DIMENSIONS], None) for b, m, a in boxes]
    return catalog, spark.createDataFrame(mapping, BOX_MAPPING_SCHEMA)


def test_each_statement_finds_its_aggregate(spark, tables):
    replies = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(REPLIES)], "reply_id long, step string, aggregate_names array<string>, reply string")
    rows = reply_statements(replies, *tables).collect()
    for i, (_, _, reply, expected) in enumerate(REPLIES):
        got = [(r.item, r.aggregate_name, r.status) for r in rows if r.reply_id == i]
        assert sorted(got, key=str) == sorted(expected, key=str), reply
    assert {r.statement for r in rows if r.reply_id == 0} == {A, None, C}
    assert reply_statements(replies.limit(0), *tables).count() == 0


def test_alignment_equals_trying_all(spark):
    rng = np.random.default_rng(5)

    def best(s):
        if not s.size:
            return 0.0
        return max(best(s[1:]), best(s[:, 1:]), s[0, 0] + best(s[1:, 1:]))

    for _ in range(100):
        scores = rng.random((rng.integers(0, 5), rng.integers(0, 5)))
        taken = _best_in_order(scores)
        placed = [i for i in taken if i >= 0]
        assert placed == sorted(set(placed))
        assert abs(sum(scores[i, j] for j, i in enumerate(taken) if i >= 0) - best(scores)) < 1e-9
