"""The formula fold and the nested-formula shape test on numeric formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formulary.functions import equations as eq
from formulary.functions.arithmetic import fold_formula

FORMULAS = [
    "0.5*((1+2)-3.5)",
    "-(2+3)*4",
    "2*(3+(4-(5*2)))/7",
    "1/(2-2)+3",
    "((((2))))",
    "-3+4*-2",
    "2/-(1+3)",
    "1-2-3",
    "8/2/2",
    "1+2*3-4/2",
    "2*3/4*5",
    "-(-(3))",
    "0/5",
    "7",
]
MALFORMED = ["(1+2", "1+)2(", "()", "2(3)", "max(1,2)", "1+", "*2", "(1)(2)", "1..2"]


def _symbols(text):
    return F.transform(
        eq.nested_tokens(text),
        lambda t: F.struct(
            F.when(t.rlike("^[0-9]"), F.lit("v")).otherwise(t).alias("symbol"),
            F.when(t.rlike("^[0-9]"), t.cast("double")).alias("value"),
        ),
    )


def _python_value(formula):
    try:
        return eval(formula)  # one of the numeric formulas above
    except ZeroDivisionError:
        return None


def _python_depth(formula):
    depth = deepest = 0
    for ch in formula:
        depth += (ch == "(") - (ch == ")")
        deepest = max(deepest, depth)
    return deepest


def test_fold_matches_python(spark):
    df = spark.createDataFrame([(f,) for f in FORMULAS], "f string")
    rows = df.select(
        "f",
        fold_formula(_symbols(F.col("f"))).alias("v"),
        eq.nesting_depth(F.col("f")).alias("d"),
        eq.is_nested_formula(F.col("f")).alias("ok"),
    ).collect()
    assert len(rows) == len(FORMULAS)
    for r in rows:
        assert r.ok == ("(" in r.f), r.f  # without a group, a formula isn't a nested one
        assert r.d == _python_depth(r.f), r.f
        want = _python_value(r.f)
        if want is None:
            assert r.v is None, r.f
        else:
            assert r.v == pytest.approx(want, rel=1e-12, abs=1e-12), r.f


def test_malformed_formulas_are_rejected(spark):
    df = spark.createDataFrame([(f,) for f in MALFORMED] + [(None,)], "f string")
    rows = df.select("f", eq.is_nested_formula(F.col("f")).alias("ok")).collect()
    assert [r.f for r in rows if r.ok] == []
