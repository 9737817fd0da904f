"""Term-by-term values against a brute-force evaluation on small built tables.

The tables below are made up for the test: two dimensions, a handful of
boxes (a leaf grid, a total box and a box with two mapping rows), two bank
groups, and facts with copies, NULL positions and a NULL bank.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from formulary.operators.evaluate import CatalogEvaluation
from formulary.schema import BANK_MEMBERS_SCHEMA, BOX_MAPPING_SCHEMA, DIMENSIONS, EQUATION_CATALOG_SCHEMA, POSITIONS_SCHEMA

D = dt.date(2024, 9, 30)
LOADED = dt.datetime(2024, 1, 1)

# box -> list of mapping rows (dimension values on met and bas; None = unconstrained)
BOXES = {
    "A1": [("m1", "a")],
    "A2": [("m1", "b")],
    "B1": [("m2", "a")],
    "AT": [("m1", None)],
    "TWO": [("m2", "a"), ("m2", None)],
    "Z0": [("m9", "z")],
}
MEMBERS = [("G1", "K1"), ("G1", "K2"), ("G2", "K2"), ("G2", "K3"), ("G1", "K1")]
# (position_id, bank, met, bas, position)
FACTS = [
    (1, "K1", "m1", "a", "10.50"),
    (2, "K2", "m1", "a", "4.25"),
    (3, "K3", "m1", "b", "7.00"),
    (4, "K1", "m2", "a", "3.00"),
    (5, None, "m1", "b", "2.00"),
    (6, "K2", "m2", "c", "1.75"),
    (7, "K3", "m1", "a", None),
    (1, "K1", "m1", "a", "10.50"),
    (4, "K1", "m2", "a", "3.00"),
]
EQUATIONS = [
    "[BX.A1]+[BX.A2]",
    "[BX.A1]-[BX.AT]+[BX.A2]",
    "-[BX.A1]+[B.G1][BX.A2]",
    "[B.G2][BX.AT]-0.5*([BX.A1]-[B.G1][BX.B1])",
    "2.5*[BX.A1]/[BX.A2]-[BX.B1]",
    "[BX.A1]/[BX.Z0]",
    "[BX.TWO]+[BX.B1]",
    "[BX.AT]*[BX.A2]/4.0",
    "(-[BX.A1]+[BX.A2])*3.0",
    "[BX.A1]+[BX.A1]+[BX.B1]",
    "[BX.Z0]",
]


def _row_selects(row, met, bas):
    rm, rb = row
    return (rm is None or rm == met) and (rb is None or rb == bas)


def brute_box_value(box, group):
    banks = {b for g, b in MEMBERS if g == group} if group else None
    seen, total = set(), Decimal(0)
    for pid, bank, met, bas, pos in FACTS:
        if pid in seen:
            continue
        if any(_row_selects(r, met, bas) for r in BOXES[box]) and (banks is None or bank in banks):
            seen.add(pid)
            if pos is not None:
                total += Decimal(pos)
    return total


TERM = re.compile(r"(?:\[B\.([^\]]+)\])?\[BX\.([^\]]+)\]")


def brute_value(equation):
    text = TERM.sub(lambda m: repr(float(brute_box_value(m.group(2), m.group(1)))), equation)
    try:
        return eval(text)  # the text is one of the equations above with numbers substituted
    except ZeroDivisionError:
        return None


def brute_signed(equation):
    """Signed decimal sum of box terms for + and - equations."""
    total = Decimal(0)
    tokens = re.findall(r"(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\]|\([^()]*\)|[-+*/]|[0-9.]+", equation)
    sign = 1
    for tok in tokens:
        if tok in "+-":
            sign = -1 if tok == "-" else 1
        elif tok.startswith("("):
            inner = 1
            for t in re.findall(r"(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\]|[-+]", tok):
                if t in "+-":
                    inner = -1 if t == "-" else 1
                else:
                    m = TERM.match(t)
                    total += sign * inner * brute_box_value(m.group(2), m.group(1))
                    inner = 1
        elif tok.startswith("["):
            m = TERM.match(tok)
            total += sign * brute_box_value(m.group(2), m.group(1))
    return total


@pytest.fixture(scope="module")
def evaluation(spark):
    catalog = spark.createDataFrame(
        [(i + 1, f"AGG{i}", None, e, None, "M", "f1.csv", LOADED) for i, e in enumerate(EQUATIONS)],
        EQUATION_CATALOG_SCHEMA,
    )
    rows = []
    for box, mrows in BOXES.items():
        for met, bas in mrows:
            dims = {d: None for d in DIMENSIONS}
            dims["met"], dims["bas"] = met, bas
            rows.append((box, "T", "R", "C", *[dims[d] for d in DIMENSIONS], None))
    mapping = spark.createDataFrame(rows, BOX_MAPPING_SCHEMA)
    members = spark.createDataFrame(MEMBERS, BANK_MEMBERS_SCHEMA)
    facts = []
    for pid, bank, met, bas, pos in FACTS:
        dims = {d: None for d in DIMENSIONS}
        dims["met"], dims["bas"] = met, bas
        facts.append((pid, bank, D, *[dims[d] for d in DIMENSIONS], Decimal(pos) if pos else None, LOADED))
    positions = spark.createDataFrame(facts, POSITIONS_SCHEMA)
    return CatalogEvaluation(catalog, mapping, members, positions, [D])


def test_arithmetic_matches_brute_force(evaluation):
    got = {r.aggregate_name: r for r in evaluation.arithmetic_aggregates().collect()}
    assert len(got) == len(EQUATIONS)
    for i, e in enumerate(EQUATIONS):
        row = got[f"AGG{i}"]
        assert row.status == "ok", e
        want = brute_value(e)
        if want is None:
            assert row.aggregate_result is None, e
        else:
            assert row.aggregate_result == pytest.approx(want, rel=1e-12, abs=1e-9), e


def test_signed_terms_match_brute_force(evaluation):
    got = {r.aggregate_name: r.aggregate_result for r in evaluation.signed_term_aggregates().collect()}
    for i, e in enumerate(EQUATIONS):
        if re.search(r"[*/]", e):
            assert f"AGG{i}" not in got
            continue
        assert got[f"AGG{i}"] == brute_signed(e), e


def test_contributions_sum_to_signed_result(evaluation):
    signed = {r.aggregate_name: r.aggregate_result for r in evaluation.signed_term_aggregates().collect()}
    sums = {}
    for r in evaluation.term_contributions().collect():
        sums[r.aggregate_name] = sums.get(r.aggregate_name, Decimal(0)) + r.contribution
    for name, value in signed.items():
        assert sums.get(name, Decimal(0)) == value


def test_box_with_two_rows_counts_each_fact_once(evaluation):
    values = {(r.box_code, r.bank_group): r.box_value for r in evaluation.term_values.collect()}
    assert values[("TWO", None)] == brute_box_value("TWO", None) == Decimal("4.75")


def test_catalog_values_by_bank_sum_to_total(evaluation):
    signed = {r.aggregate_name: r.aggregate_result for r in evaluation.signed_term_aggregates().collect()}
    per_bank = {}
    for r in evaluation.aggregate_values_by_bank().collect():
        per_bank[r.aggregate_name] = per_bank.get(r.aggregate_name, Decimal(0)) + r.aggregate_result
    # Facts with a NULL bank (id 5, in box A2) are left out of the per-bank split.
    a2_null_bank = Decimal("2.00")
    assert per_bank["AGG0"] == signed["AGG0"] - a2_null_bank


# Formulas the nested evaluation takes: groups that nest, hold constants or
# products, and signs leading a group or an operand.
NESTED_EQUATIONS = [
    "0.5*(([BX.A1]+[BX.A2])-[BX.B1])",
    "-([BX.A1]*2.0+[B.G1][BX.AT])/(([BX.B1]))",
    "([BX.A1]-(0.25*([BX.TWO]-(-[BX.A2]))))*3",
    "[BX.A1]/([BX.Z0]+([BX.Z0]))",
    "2*(-[BX.A1]+[BX.A2]) - ( [BX.AT] / 4 )",
    "[BX.A1]*(2.0+3.0)",
]
# Lines it leaves out: supported shapes, a missing box, a function word, a
# flow tag and unbalanced parentheses.
SKIPPED_EQUATIONS = [
    "[BX.A1]+[BX.A2]",
    "0.5*(([BX.A1]+[BX.NOPE])-[BX.B1])",
    "max(([BX.A1]+[BX.A2]),[BX.B1])",
    "(([BX.A1]+[BX.A2])-[BX.B1])BTFLOW",
    "(([BX.A1]+[BX.A2])-[BX.B1]",
]


def brute_nested(equation):
    text = TERM.sub(lambda m: repr(float(brute_box_value(m.group(2), m.group(1)))), equation)
    try:
        return eval(text.replace("BTFLOW", ""))  # one of the formulas above with numbers substituted
    except ZeroDivisionError:
        return None


def brute_depth(equation):
    depth = deepest = 0
    for ch in equation:
        depth += (ch == "(") - (ch == ")")
        deepest = max(deepest, depth)
    return deepest


@pytest.fixture(scope="module")
def nested_evaluation(spark, evaluation):
    lines = NESTED_EQUATIONS + SKIPPED_EQUATIONS
    catalog = spark.createDataFrame(
        [(i + 1, f"NEST{i}", None, e, None, "M", "f1.csv", LOADED) for i, e in enumerate(lines)],
        EQUATION_CATALOG_SCHEMA,
    )
    return CatalogEvaluation(catalog, evaluation.mapping, evaluation.members, evaluation.positions, [D])


def test_nested_groups_match_brute_force(nested_evaluation):
    got = {r.aggregate_name: r for r in nested_evaluation.nested_group_values().collect()}
    assert set(got) == {f"NEST{i}" for i in range(len(NESTED_EQUATIONS))}
    for i, e in enumerate(NESTED_EQUATIONS):
        row = got[f"NEST{i}"]
        assert row.reporting_date == D
        assert row.depth == brute_depth(e), e
        want = brute_nested(e)
        if want is None:
            assert row.aggregate_result is None, e
        else:
            assert row.aggregate_result == pytest.approx(want, rel=1e-12, abs=1e-9), e
