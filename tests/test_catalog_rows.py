"""Catalog, log and fact queries against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from formulary.operators import facts as fx
from formulary.operators import profile as pf
from formulary.operators import tokens as tk
from formulary.schema import BANK_MEMBERS_SCHEMA, DIMENSIONS, EQUATION_CATALOG_SCHEMA, POSITIONS_SCHEMA, QUERY_LOG_SCHEMA
from formulary.sources.inventory import schema_inventory
from formulary.sources.query_log import latest_query_records

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
LINES = [
    ("SUM", "[BX.A1]-[BX.B1]", OLD), ("SUM", "[BX.A1]+[BX.B1]", NEW),
    ("DIFF", "[BX.A1]+[BX.B1]-[B.G1][BX.C1]", OLD), ("MINUS", "-[BX.A1]", OLD),
    ("GROUPS", "2.5*([BX.A1]-[B.G1][BX.B1])-([BX.C1]+[BX.A1])", OLD), ("RATIO", "[BX.A1]-[BX.B1]/[BX.C1]", OLD),
    ("sum", None, OLD), ("NONE", "[BX.ZZ]", OLD),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(i, n, None, e, None, "M", "f", t) for i, (n, e, t) in enumerate(LINES)], EQUATION_CATALOG_SCHEMA)


def test_subtractions_use_latest_definitions(catalog):
    rows = {r.aggregate_name: r for r in pf.subtraction_equations(catalog).collect()}
    assert set(rows) == {"DIFF", "MINUS"}
    assert (rows["DIFF"].box_codes, rows["DIFF"].bank_groups) == (["A1", "B1", "C1"], ["G1"])


def test_named_aggregates_match_exactly(catalog):
    rows = pf.load_named_aggregates(catalog, ["SUM", "SUM", "diff", "NONE", "absent"]).collect()
    assert {(r.aggregate_name, r.original_equation) for r in rows} == {("SUM", "[BX.A1]+[BX.B1]"), ("NONE", "[BX.ZZ]")} and len(rows) == 2


def test_members_of_groups_keep_sign_bank_and_order(catalog):
    rows = [r for r in tk.group_members(catalog).collect() if r.aggregate_name == "GROUPS"]
    rows.sort(key=lambda r: (r.token_index, r.member_index))
    assert [(r.member_index, r.sign, r.bank_group, r.box_code) for r in rows] == [(0, "+", None, "A1"), (1, "-", "G1", "B1"), (0, "+", None, "C1"), (1, "+", None, "A1")]
    assert len({r.token_index for r in rows}) == 2


def test_documents_list_typed_parts(catalog):
    (row,) = tk.constant_equation_documents(catalog).collect()
    document = json.loads(row.parsed_document)
    assert row.aggregate_name == "GROUPS"
    assert [p["part"] for p in document["parts"]] == ["2.5", "*", "([BX.A1]-[B.G1][BX.B1])", "-", "([BX.C1]+[BX.A1])"]
    assert [p.get("boxes") for p in document["parts"]] == [None, None, ["A1", "B1"], None, ["C1", "A1"]]
    assert len({p["type"] for p in document["parts"]}) == 3 and document["execution_order"] == [0, 1, 2, 3, 4]


def test_facts_of_bank_groups_come_once(spark):
    day = dt.date(2024, 9, 30)
    facts = spark.createDataFrame([(i, b, day, *[None] * len(DIMENSIONS), None, NEW) for i, b in enumerate(["K1", "K2", "K3", None])], POSITIONS_SCHEMA)
    members = spark.createDataFrame([("G1", "K1"), ("G1", "K1"), ("G2", "K1"), ("G2", "K2")], BANK_MEMBERS_SCHEMA)

    def banks(groups):
        return sorted(r.position_id for r in fx.positions_for_banks(facts, members, groups).collect())

    assert (banks(["G1"]), banks(["G1", "G2"]), banks(["G9"]), banks([])) == ([0], [0, 1], [], [0, 1, 2, 3])


def test_newest_record_by_version_then_time_then_id(spark):
    d, e = dt.date(2024, 9, 30), dt.date(2024, 8, 31)
    rows = [(1, "A", d, 2, OLD), (2, "A", d, 1, NEW), (3, "A", d, None, NEW), (4, "A", e, None, OLD), (5, "A", e, None, NEW), (6, "A", e, None, NEW), (7, None, d, 9, NEW)]
    log = spark.createDataFrame([(i, n, "{}", f"q{i}", day, v, t, None) for i, n, day, v, t in rows], QUERY_LOG_SCHEMA)
    assert {(r.reporting_date, r.record_id, r.sql_query) for r in latest_query_records(log).collect()} == {(d, 1, "q1"), (e, 6, "q6")}


def test_inventory_marks_shared_columns(spark, scratch):
    spark.range(1).selectExpr("id AS a", "'x' AS b").write.parquet(f"{scratch}/one.parquet")
    spark.range(1).selectExpr("'x' AS b", "1 AS c").write.parquet(f"{scratch}/two.parquet")
    rows = schema_inventory(spark, scratch, ("one", "two", "absent")).collect()
    assert [tuple(r) for r in sorted(rows)] == [("one", "a", 0, "bigint", False), ("one", "b", 1, "string", True), ("two", "b", 0, "string", True), ("two", "c", 1, "int", False)]
