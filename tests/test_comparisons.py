"""Comparisons of aggregates against plain evaluations on small tables made up for the test.

Two dimensions, leaf boxes and totals over them, two bank groups, and facts on two dates, some of
them copies, late or without a bank.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from formulary.operators.evaluate import CatalogEvaluation
from formulary.schema import BANK_MEMBERS_SCHEMA, BOX_MAPPING_SCHEMA, DIMENSIONS, EQUATION_CATALOG_SCHEMA, POSITIONS_SCHEMA

P, D = dt.date(2024, 8, 31), dt.date(2024, 9, 30)
BOXES = {"A1": [("m1", "a")], "A2": [("m1", "b")], "B1": [("m2", "a")], "AT": [("m1", None)], "AU": [("m1", None)], "ALL": [(None, None)], "TWO": [("m1", "a"), ("m2", "a")]}
MEMBERS = [("G1", "K1"), ("G1", "K2"), ("G2", "K2"), ("G2", "K3"), ("G1", "K1")]
# id, bank, date, met, bas, amount, days until received
FACTS = [
    (1, "K1", D, "m1", "a", "10.50", 5), (1, "K1", D, "m1", "a", "10.50", 5), (2, "K2", D, "m1", "a", "4.25", 90), (3, "K3", D, "m1", "b", "7.00", 9),
    (4, "K1", D, "m2", "a", "3.00", 9), (5, None, D, "m1", "b", "2.00", 9), (6, "K2", P, "m1", "a", "6.00", 9), (7, "K3", P, "m1", "b", "7.00", 61),
    (8, "K1", P, "m2", "a", "1.00", 60), (9, "K3", D, "m1", "a", None, 9), (10, "K2", None, "m1", "a", "8.00", 9), (11, "K4", D, "m1", "a", "-10.50", 200),
]
# name, equation, file; later files redefine names
LINES = [
    ("SUM", "[BX.A1]+[BX.A2]", 1), ("TURNED", "[BX.A2] + [BX.A1]KYLEVEL", 1), ("GROUPED", "[B.G1][BX.A1]+[BX.A2]", 1), ("MINUS", "[BX.A1]-([BX.B1]-[BX.A2])", 1),
    ("SPLIT", "[BX.A1]+[BX.A2]-[BX.B1]", 1), ("TWICE", "[BX.A1]+[BX.A1]+[BX.AT]", 1), ("NOTHING", "[BX.A1]-[BX.A1]", 1), ("EMPTY", "[BX.B1]-[BX.B1]", 1),
    ("TOTALS", "[B.G1][BX.ALL]+[BX.AT]+[BX.AU]+[B.G2][BX.A1]+[BX.TWO]", 1), ("RATIO", "[BX.A1]/[BX.B1]", 1), ("PART", "[BX.AT]+[BX.A1]+[BX.NOPE]", 1), ("GONE", "[BX.NOPE]", 1),
    ("SUM", "[BX.A2]+[BX.A1]", 2), ("RATIO", "[BX.A1]/[BX.B1]", 2), ("MINUS", "2.0*[BX.A1]", 2), ("BLANK", " ", 2), ("NEW", "[BX.AT]", 2),
    ("BLANK", "[BX.B1]", 3), ("SUM", None, 3), ("SUM", "[BX.NOPE]+[BX.A1]", 4),
]
TERM = re.compile(r"(?:\[B\.([^\]]+)\])?\[BX\.([^\]]+)\][A-Z]*")


def covers(row, met, bas):
    return row[0] in (None, met) and row[1] in (None, bas)


def box_value(box, group=None, date=D, bank=None, early_days=None, facts=FACTS):
    banks, facts = {b for g, b in MEMBERS if g == group}, {f[0]: f for f in facts}.values()
    return sum(
        (Decimal(f[5]) for f in facts if f[2] == date and f[5] and any(covers(r, f[3], f[4]) for r in BOXES[box])
         and (group is None or f[1] in banks) and bank in (None, f[1]) and (early_days is None or f[6] <= early_days)), Decimal(0)
    )


def value(equation, **given):
    """The equation with box values in place of its terms, worked out by Python."""
    try:
        return eval(TERM.sub(lambda m: f"Decimal('{box_value(m[2], m[1], **given)}')", re.sub(r"\b(\d+\.\d+)", r"Decimal('\1')", equation)))
    except ArithmeticError:
        return None


def latest():
    return {name: equation for name, equation, _ in LINES}


def ok(equation):
    return bool(equation and equation.strip()) and "NOPE" not in equation


@pytest.fixture(scope="module")
def tables(spark):
    def dims(met, bas):
        return [{"met": met, "bas": bas}.get(d) for d in DIMENSIONS]

    catalog = [(i, n, None, e, None, "M", f"f{k}.csv", dt.datetime(2024, k, 1)) for i, (n, e, k) in enumerate(LINES)]
    mapping = [(b, "T", "R", "C", *dims(*r), None) for b, rows in BOXES.items() for r in rows]
    facts = [(i, b, d, *dims(m, a), v and Decimal(v), dt.datetime.combine(d or D, dt.time()) + dt.timedelta(days=late)) for i, b, d, m, a, v, late in FACTS]
    return (
        spark.createDataFrame(catalog, EQUATION_CATALOG_SCHEMA), spark.createDataFrame(mapping, BOX_MAPPING_SCHEMA),
        spark.createDataFrame(MEMBERS, BANK_MEMBERS_SCHEMA), spark.createDataFrame(facts, POSITIONS_SCHEMA),
    )


def test_nested_groups_by_bank_group(spark, tables):
    equations = {"N1": "2*-([BX.A1]+[B.G1][BX.AT])", "N2": "([BX.A1]*2.0)/([BX.B1]-(1.0))", "N3": "2*-[BX.A1]"}
    catalog = spark.createDataFrame([(i, n, None, e, None, "M", "f", dt.datetime(2024, 1, 1)) for i, (n, e) in enumerate(equations.items())], EQUATION_CATALOG_SCHEMA)
    got = {(r.aggregate_name, r.bank_group): r.aggregate_result for r in CatalogEvaluation(catalog, *tables[1:], [D]).nested_group_values_by_bank_group().collect()}
    # G1 holds K1 and K2, G2 holds K2 and K3: A1 is 14.75 and 4.25, AT within G1 likewise; B1 is 3 and 0.
    assert got == {("N1", "G1"): -59.0, ("N1", "G2"): -17.0, ("N2", "G1"): 14.75, ("N2", "G2"): -8.5}


def test_every_batch_of_dates_folds_factors_that_were_made_once(tables):
    ev = CatalogEvaluation(*tables)
    factors = ev.factors
    assert ev.for_dates([D]).factors is factors
    plan = factors._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "Generate" not in plan
