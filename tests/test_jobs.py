"""Write jobs: resume, rerun, incremental refresh, upserts and log appends."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from formulary.functions import equations as eq
from formulary.operators import facts as fx
from formulary.operators.evaluate import CatalogEvaluation
from formulary.schema import CATALOG_CSV_HEADER
from formulary.sources.catalog_csv import read_equation_csv
from formulary.sources.tables import Inputs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root

KEY = ["aggregate_name", "reporting_date"]


def test_no_bank_groups_return_every_position(spark):
    inputs = Inputs(spark, data_root("sf0.001"))
    none = spark.createDataFrame([], "bank_group string")
    assert fx.positions_for_bank_groups(inputs.positions, inputs.members, none).count() == inputs.positions.count()


def test_nested_formulas_keep_spaces_in_names_and_need_a_group(spark):
    rows = [("2.0*(([B.UK BANKS][BX.A] + [BX.A]))",), ("2*-[BX.A]",)]
    made = spark.createDataFrame(rows, "equation string")
    found = made.select(eq.is_nested_formula(F.col("equation")), eq.nested_tokens(F.col("equation"))).collect()
    assert [r[0] for r in found] == [True, False]
    assert "[B.UK BANKS][BX.A]" in found[0][1]


def test_csv_reader_keeps_text_exactly(spark, scratch):
    # Made-up catalog lines exercising quoting: comma, quote, line break,
    # leading and trailing spaces, an empty string and a NULL field.
    folder = os.path.join(scratch, "f1")
    os.makedirs(folder)
    header = ",".join(CATALOG_CSV_HEADER)
    body = (
        'A£1,"desc, with comma","[BX.A]+[BX.B]",,M\n'
        'B2,"say ""hi""","  [BX.C] ",SUM,""\n'
        'C3,"two\nlines",[BX.D],,Q\n'
    )
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + body)
    folder2 = os.path.join(scratch, "f2")
    os.makedirs(folder2)
    with open(os.path.join(folder2, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\nD4,,[BX.E],,A\n")
    lines, counts = read_equation_csv(spark, [(folder, "one.csv"), (folder2, "two.csv")])
    got = {r.seq: r for r in lines.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].aggregate_name == "A£1" and got[1].description == "desc, with comma"
    assert got[1].functions_used is None
    assert got[2].description == 'say "hi"' and got[2].equation == "  [BX.C] " and got[2].frequency == ""
    assert got[3].description == "two\nlines"
    assert got[4].source_file == "two.csv" and got[4].description is None
    assert {r.source_file: r.lines_read for r in counts.collect()} == {"one.csv": 3, "two.csv": 1}


def test_values_from_stored_cells_equal_those_from_facts(spark, scratch):
    inputs = Inputs(spark, data_root("sf0.001"))
    fresh = CatalogEvaluation(inputs.catalog, inputs.mapping, inputs.members, inputs.positions, [dt.date(2024, 9, 30)])
    stored = fresh.for_dates(fresh.dates)
    stored.store_cells(f"{scratch}/cells")
    assert_same_rows(rows_of_spark(stored.catalog_values()), rows_of_spark(fresh.catalog_values()))
