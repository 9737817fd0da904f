"""Facts paired with the boxes that select them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from formulary.operators import matching
from formulary.operators.evaluate import CatalogEvaluation
from formulary.operators.matching import envelope_points, envelope_totals, select_boxes
from formulary.schema import BOX_MAPPING_SCHEMA, DIMENSIONS


def dims(**values):
    return [values.get(d) for d in DIMENSIONS]


def test_each_fact_meets_a_box_once_and_expanded_facts_are_not_shuffled(spark):
    boxes = [("A", dims(met="m", bas="a")), ("A", dims(met="m")), ("B", dims(bas="a")), ("C", dims(met="a")), ("ALL", dims())]
    mapping = spark.createDataFrame([(b, "T", "R", "C", *d, None) for b, d in boxes], BOX_MAPPING_SCHEMA)
    facts = [(1, dims(met="m", bas="a")), (2, dims(met="m", cud="a")), (3, dims(bas="a")), (4, dims())]
    rows = spark.createDataFrame([(i, *d) for i, d in facts], "id int, " + ", ".join(f"{d} string" for d in DIMENSIONS))
    pairs = select_boxes(rows, mapping)
    assert "SortMergeJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.id, r.box_code) for r in pairs.collect())
    assert got == [(1, "A"), (1, "ALL"), (1, "B"), (2, "A"), (2, "ALL"), (3, "ALL"), (3, "B"), (4, "ALL")]


def test_matching_runs_in_compiled_code_and_tells_equal_values_of_two_dimensions_apart(spark):
    boxes = [("A", dims(met="x", cud="y")), ("A", dims(bas="z")), ("B", dims(met="y", cud="x")), ("C", dims(met="x", cud="x"))]
    mapping = spark.createDataFrame([(b, "T", "R", "C", *d, None) for b, d in boxes], BOX_MAPPING_SCHEMA)
    facts = [(1, dims(met="x", cud="y", bas="z")), (2, dims(met="y", cud="x")), (3, dims(met="x", cud="x", mpt="x")), (4, dims(cud="x"))]
    rows = spark.createDataFrame([(i, *d) for i, d in facts], "id int, " + ", ".join(f"{d} string" for d in DIMENSIONS))
    pairs = select_boxes(rows, mapping).select("id", "box_code")
    # Functions with a lambda are interpreted for each pair, and keep the joins around them from being compiled.
    assert "lambda" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, pairs.collect())) == [(1, "A"), (2, "B"), (3, "C")]


def test_envelopes_are_compared_with_values_and_not_with_every_date_and_bank(spark):
    columns = "reporting_date int, bank_groups_of_bank array<string>, cell_total int, " + ", ".join(f"{d} string" for d in DIMENSIONS)
    cells = [(day, [group], 1, *dims(met="m", bas=value, cud="other")) for day in range(5) for group in "PQ" for value in "ab"]
    cells = spark.createDataFrame(cells, columns)
    masks = spark.createDataFrame([(0b101,), (0b1,), (0b1000,)], "_mask int")
    totals, points = envelope_totals(cells, masks), envelope_points(cells, masks)
    assert (totals.count(), points.count()) == (30, 3)
    found = totals.join(points, ["_digest", "_second"]).groupBy("_mask", "bas").agg({"cell_total": "sum"}).collect()
    assert sorted((r._mask, r.bas or "", r[2]) for r in found) == [(1, "", 20), (5, "a", 10), (5, "b", 10)]


def test_envelope_sums_are_the_same_whether_combinations_are_listed_or_not(spark, monkeypatch):
    columns = "bank string, reporting_date date, position_id long, position decimal(18,2), received_at timestamp, " + ", ".join(f"{d} string" for d in DIMENSIONS)
    now = dt.datetime(2024, 1, 31)
    facts = [("P", "m", "a", 1), ("Q", "m", "a", 2), ("P", "m", "b", 4), ("P", "m", "c", 8), ("P", None, "a", 16), ("R", "n", "b", 32)]
    positions = spark.createDataFrame([(bank, now.date(), i, Decimal(v), now, *dims(met=met, bas=bas)) for i, (bank, met, bas, v) in enumerate(facts)], columns)
    boxes = [("AAA01A", dims(met="m", bas="a")), ("AAA02A", dims(met="m", bas="b")), ("AAA03A", dims(met="n")), ("AAA04A", dims())]
    mapping = spark.createDataFrame([(b, "T", "R", "C", *d, None) for b, d in boxes], BOX_MAPPING_SCHEMA)
    members = spark.createDataFrame([("G", "P"), ("H", "Q"), ("H", "P")], "bank_group string, bank string")
    envelopes = [("both", [], ["m"], ["a", "b"]), ("same", [], ["m"], ["a", "b"]), ("group", ["G", "H"], ["m"], ["a"]), ("wide", [], ["m", "n"], None), ("open", ["G"], None, None)]
    envelopes = spark.createDataFrame([(n, g, *dims(met=met, bas=bas)) for n, g, met, bas in envelopes], "aggregate_name string, bank_groups array<string>, " + ", ".join(f"{d} array<string>" for d in DIMENSIONS))
    expected = {"both": 7, "same": 7, "group": 3, "wide": 47, "open": 29}
    for most in (1 << 13, 1):
        monkeypatch.setattr(matching, "LISTED_COMBINATIONS", most)
        ev = CatalogEvaluation(None, mapping, members, positions)
        ev.envelopes = envelopes
        assert {r.aggregate_name: int(r.envelope_result) for r in ev.envelope_sums.collect()} == expected
        assert (ev.long_envelopes is None) == (most > 1)


def test_totals_that_no_envelope_asks_for_are_not_made(spark):
    columns = "reporting_date int, bank_groups_of_bank array<string>, cell_total int, " + ", ".join(f"{d} string" for d in DIMENSIONS)
    cells = spark.createDataFrame([(1, None, 1, *dims(met="m", bas=f"b{i}")) for i in range(50)], columns)
    asked = spark.createDataFrame([("E", dims(met=["m"], bas=["b1", "b2", "other"]))], "envelope string, d array<array<string>>")
    asked = asked.select("envelope", *[F.col("d")[i].alias(d) for i, d in enumerate(DIMENSIONS)])
    points = matching.combination_points(matching.envelope_combinations(asked)).localCheckpoint()
    assert points.count() == 3
    assert matching.combination_totals(cells, points).count() == 2


def test_broadest_rows_leave_out_rows_within_another(spark):
    boxes = [("A", dims(met="m", bas="a")), ("B", dims(met="m")), ("C", dims(met="m")), ("D", dims(bas="b", cud="c")), ("E", dims(bas="a", cud="c"))]
    mapping = spark.createDataFrame([(b, "T", "R", "C", *d, None) for b, d in boxes], BOX_MAPPING_SCHEMA)
    kept = matching.broadest_rows(mapping).select("met", "bas", "cud").collect()
    assert sorted(map(str, map(tuple, kept))) == ["('m', None, None)", "(None, 'a', 'c')", "(None, 'b', 'c')"]
