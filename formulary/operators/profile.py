"""Profile the equation catalog and pick each aggregate's latest definition.

Every function takes and returns DataFrames; the catalog is profiled with
native expressions in one projection, so the plan is a scan plus a project
(plus one shuffle on the aggregate name where latest definitions are kept).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formulary.functions import equations as eq

PROFILE_COLUMNS = (
    "seq", "aggregate_name", "original_equation", "operators", "box_codes", "bank_groups",
    "execution_order", "aggfunction", "description", "frequency",
)


def profile_equations(catalog: DataFrame) -> DataFrame:
    """Profile every catalog line: operators, boxes, bank groups, tags, class.

    One row per catalog line, repeats and redefinitions included.  A NULL
    equation gives empty arrays and the single-box class.
    """
    equation = F.col("equation")
    ops = eq.operators(equation)
    return catalog.select(
        "seq",
        "aggregate_name",
        equation.alias("original_equation"),
        ops.alias("operators"),
        eq.box_codes(equation).alias("box_codes"),
        eq.bank_groups(equation).alias("bank_groups"),
        eq.equation_class(ops).alias("execution_order"),
        eq.function_tags(equation).alias("aggfunction"),
        "description",
        "frequency",
    )


def latest_lines(catalog: DataFrame) -> DataFrame:
    """Per exact non-NULL aggregate name, the catalog line with the largest seq.

    The window shuffles on the name only; a name has a handful of lines, so
    no partition grows with the catalog.
    """
    w = Window.partitionBy("aggregate_name").orderBy(F.col("seq").desc())
    return (
        catalog.where(F.col("aggregate_name").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def profile_latest(catalog: DataFrame) -> DataFrame:
    """The profile table: latest definitions, profiled, keyed by name."""
    return profile_equations(latest_lines(catalog)).select(
        "aggregate_name", *[c for c in PROFILE_COLUMNS if c != "aggregate_name"]
    )


def is_summation(ops_col: str = "operators") -> F.Column:
    """Operators none or exactly '+': the summation route."""
    ops = F.col(ops_col)
    return (F.size(ops) == 0) | ((F.size(ops) == 1) & F.array_contains(ops, "+"))


def is_add_subtract(ops_col: str = "operators") -> F.Column:
    """Operators a subset of {+, -}, none included."""
    ops = F.col(ops_col)
    return F.size(F.array_except(ops, F.array(F.lit("+"), F.lit("-")))) == 0


def summation_equations(catalog: DataFrame) -> DataFrame:
    """Latest definitions whose only operator is '+' or that have none.

    NULL, blank and flow-tagged equations pass, as the summation filter
    only looks at operators.
    """
    return profile_latest(catalog).where(is_summation()).select(
        "aggregate_name", "seq", "original_equation", "operators", "box_codes", "bank_groups",
        "execution_order",
    )


def subtraction_equations(catalog: DataFrame) -> DataFrame:
    """Latest definitions that subtract, with at most '+' besides."""
    ops = F.col("operators")
    return profile_latest(catalog).where(F.array_contains(ops, "-") & is_add_subtract()).select(
        "aggregate_name", "seq", "original_equation", "operators", "box_codes", "bank_groups",
        "execution_order",
    )


def load_named_aggregates(catalog: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """Profiles of the listed aggregate names (exact match).

    ``names`` may be a DataFrame with a ``name`` column or a Python list; a
    list is turned into a small DataFrame so a long list becomes a semi join
    rather than a huge IN predicate.
    """
    profiles = profile_latest(catalog)
    if not isinstance(names, DataFrame):
        spark = catalog.sparkSession
        names = spark.createDataFrame([(n,) for n in names], "name string")
    wanted = names.select(F.col("name").alias("aggregate_name")).distinct()
    return profiles.join(wanted, "aggregate_name", "left_semi").select(
        "aggregate_name", "seq", "original_equation", "operators", "box_codes", "bank_groups",
        "execution_order", "aggfunction",
    )


def limit_equations(catalog: DataFrame, n: int = 100) -> DataFrame:
    """The n catalog lines with the smallest seq, unchanged (a top-n)."""
    return catalog.orderBy("seq").limit(n)


def bracket_references(catalog: DataFrame) -> DataFrame:
    """One row per bracketed reference of every catalog line, in text order."""
    return catalog.select(
        "seq", F.posexplode(eq.bracket_references(F.col("equation"))).alias("pos", "reference")
    ).select("seq", F.col("pos").cast("int").alias("pos"), "reference")
