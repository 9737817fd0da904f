"""Named queries over a delivery folder: ``query(spark, root) -> DataFrame``.

Each function reads the input tables below ``root`` and returns the lazy
result of one job with its default parameters.  The parameterised building
blocks live in :mod:`formulary.operators`; these wrappers fix the defaults a
scheduled run uses (the reporting date, the lateness threshold, ...).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from formulary.operators import facts as fx
from formulary.operators import profile as pf
from formulary.operators import resolve as rs
from formulary.operators import returns as rt
from formulary.operators import tokens as tk
from formulary.operators.evaluate import CatalogEvaluation
from formulary.operators.matching import box_keys, broadest_rows, select_boxes
from formulary.operators.reconcile import reconcile, stored_results
from formulary.operators.replies import reply_statements
from formulary.schema import DIMENSIONS, QUERY_LOG_SCHEMA
from formulary.session import fresh_subdir, shared_dir
from formulary.sources import query_log as ql
from formulary.sources.inventory import schema_inventory as inventory_of
from formulary.sources.tables import Inputs

# Reporting date evaluated by the single-date queries: a month end, as all
# reporting dates are.
DEFAULT_REPORTING_DATE = dt.date(2024, 9, 30)
# Date that the reporting date is compared with, and banks listed for each aggregate.
DEFAULT_PREVIOUS_DATE = dt.date(2024, 8, 31)
DEFAULT_DRIVERS = 5
# Days after the reporting date beyond which a fact counts as late.
DEFAULT_LATE_DAYS = 60
# Days after the reporting date at which a first estimate is made, and how far back a missing bank's last return may lie.
DEFAULT_ESTIMATE_DAYS = 15
DEFAULT_REACH_DAYS = 92
# Dates that make up a bank's history, how many of them it must have reported, and how many usual spreads it may depart.
DEFAULT_HISTORY_DATES = 12
DEFAULT_LEAST_DATES = 6
DEFAULT_SPREADS = 5
# Catalog lines kept by the capped catalog read.
DEFAULT_CATALOG_LIMIT = 100


def _evaluation(spark: SparkSession, root: str, dates=(DEFAULT_REPORTING_DATE,)) -> CatalogEvaluation:
    i = Inputs(spark, root)
    shared_dir(spark)
    return CatalogEvaluation(i.catalog, i.mapping, i.members, i.positions,
                             None if dates is None else list(dates))


# -- catalog profiling -------------------------------------------------------

def profile_equations(spark: SparkSession, root: str) -> DataFrame:
    """Profile every catalog line."""
    return pf.profile_equations(Inputs(spark, root).catalog)


def bracket_references(spark: SparkSession, root: str) -> DataFrame:
    """Every bracketed reference of every catalog line."""
    return pf.bracket_references(Inputs(spark, root).catalog)


def summation_equations(spark: SparkSession, root: str) -> DataFrame:
    """Latest definitions on the summation route."""
    return pf.summation_equations(Inputs(spark, root).catalog)


def subtraction_equations(spark: SparkSession, root: str) -> DataFrame:
    """Latest definitions on the add-and-subtract route."""
    return pf.subtraction_equations(Inputs(spark, root).catalog)


def load_named_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the aggregates that have stored queries in the query log."""
    i = Inputs(spark, root)
    names = i.query_log.select(F.col("aggregate_name").alias("name")).where(F.col("name").isNotNull())
    return pf.load_named_aggregates(i.catalog, names)


def limit_equations(spark: SparkSession, root: str) -> DataFrame:
    """The first catalog lines in load order."""
    return pf.limit_equations(Inputs(spark, root).catalog, DEFAULT_CATALOG_LIMIT)


def equation_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Typed tokens of every latest equation."""
    return tk.equation_tokens(Inputs(spark, root).catalog)


def group_members(spark: SparkSession, root: str) -> DataFrame:
    """Signed box terms inside parenthesised tokens."""
    return tk.group_members(Inputs(spark, root).catalog)


def constant_equation_documents(spark: SparkSession, root: str) -> DataFrame:
    """JSON part documents of equations holding decimal constants."""
    return tk.constant_equation_documents(Inputs(spark, root).catalog)


# -- resolution ----------------------------------------------------------------

def resolution_status(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return rs.resolution_status(i.catalog, i.mapping)


def resolve_boxes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return rs.resolve_boxes(i.catalog, i.mapping)


def dimension_envelopes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return rs.dimension_envelopes(i.catalog, i.mapping)


def catalog_class_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return rs.catalog_class_counts(i.catalog, i.mapping)


def box_usage(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return rs.box_usage(i.catalog, i.mapping)


def schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of the fact and mapping tables."""
    return inventory_of(spark, root, ("positions", "box_mapping"))


def latest_query_records(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored query per aggregate and reporting date."""
    return ql.latest_query_records(Inputs(spark, root).query_log)


def bank_group_overlap(spark: SparkSession, root: str) -> DataFrame:
    return rs.bank_group_overlap(Inputs(spark, root).members)


# -- facts -------------------------------------------------------------------------


def distinct_positions(spark: SparkSession, root: str) -> DataFrame:
    return fx.distinct_positions(Inputs(spark, root).positions)


def positions_on_date(spark: SparkSession, root: str) -> DataFrame:
    return fx.positions_on_date(Inputs(spark, root).positions, DEFAULT_REPORTING_DATE)


def positions_for_banks(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the banks in any bank group the catalog names."""
    i = Inputs(spark, root)
    named = pf.profile_latest(i.catalog).select(F.explode("bank_groups").alias("bank_group")).distinct()
    return fx.positions_for_bank_groups(i.positions, i.members, named)


def position_cells(spark: SparkSession, root: str) -> DataFrame:
    return fx.position_cells(Inputs(spark, root).positions)


def position_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return fx.position_quarantine(Inputs(spark, root).positions)


def late_positions(spark: SparkSession, root: str) -> DataFrame:
    return fx.late_positions(Inputs(spark, root).positions, DEFAULT_LATE_DAYS)


def bank_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return fx.bank_date_coverage(Inputs(spark, root).positions)


def unknown_members(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return fx.unknown_members(i.positions, i.mapping)


def unmatched_positions(spark: SparkSession, root: str) -> DataFrame:
    """Facts that no mapping row selects."""
    i = Inputs(spark, root)
    shared_dir(spark)
    # Copies are matched like their facts, so that only ids are shuffled and not all dimensions.
    keys = box_keys(broadest_rows(i.mapping)).checkpoint()
    matched = select_boxes(i.positions.select("position_id", *DIMENSIONS), keys=keys).select("position_id")
    facts = fx.drop_copies(i.positions.select("position_id", "bank", "reporting_date"))
    return facts.join(matched, "position_id", "left_anti")


def match_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every mapped box with the facts it selects on the reporting date."""
    i = Inputs(spark, root)
    facts = fx.facts(fx.positions_on_date(i.positions, DEFAULT_REPORTING_DATE))
    return select_boxes(facts.select("position_id", *DIMENSIONS), i.mapping).select("box_code", "position_id")


def box_values_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Every mapped box's value on every reporting date."""
    i = Inputs(spark, root)
    cells = fx.position_cells(i.positions)
    pairs = select_boxes(cells, i.mapping)
    return pairs.groupBy("box_code", "reporting_date").agg(
        F.sum("cell_total").cast("decimal(38,2)").alias("box_value"),
        F.sum("fact_count").cast("bigint").alias("fact_count"),
    )


def position_quantiles_by_box(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of positions per box and date."""
    i = Inputs(spark, root)
    facts = fx.facts(i.positions.where(F.col("reporting_date").isNotNull() & F.col("position").isNotNull()))
    pairs = select_boxes(facts, i.mapping)
    q = F.percentile_approx("position", [0.5, 0.99], 10000)
    return pairs.groupBy("box_code", "reporting_date").agg(
        F.count(F.lit(1)).alias("fact_count"), q.alias("_q")
    ).select(
        "box_code", "reporting_date", "fact_count",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"), F.col("_q")[1].cast("decimal(18,2)").alias("p99"),
    )


# -- evaluation on the reporting date -----------------------------------------------

def match_envelope(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).envelope_fact_pairs().select("aggregate_name", "position_id")


def sum_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: envelope sums of summation aggregates naming no bank group."""
    return _evaluation(spark, root).sum_aggregates(with_groups=False)


def sum_aggregates_by_bank_group(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).sum_aggregates(with_groups=True)


def signed_term_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).signed_term_aggregates()


def arithmetic_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).arithmetic_aggregates()


def nested_group_values(spark: SparkSession, root: str) -> DataFrame:
    """Values of formulas with nested groups, or groups holding constants or products."""
    return _evaluation(spark, root).nested_group_values()


def nested_group_values_by_bank_group(spark: SparkSession, root: str) -> DataFrame:
    """Values of formulas with nested groups for the banks of every bank group."""
    return _evaluation(spark, root).nested_group_values_by_bank_group()


def flash_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Every aggregate before all banks have reported, with the last returns of missing banks."""
    known_at = dt.datetime.combine(DEFAULT_REPORTING_DATE, dt.time(), dt.timezone.utc) + dt.timedelta(days=DEFAULT_ESTIMATE_DAYS)
    return rt.flash_estimates(_evaluation(spark, root), DEFAULT_REPORTING_DATE, known_at, DEFAULT_REACH_DAYS)


def implausible_returns(spark: SparkSession, root: str) -> DataFrame:
    """Banks' box values that break with their own history."""
    i = Inputs(spark, root)
    return rt.implausible_returns(i.positions, i.mapping, DEFAULT_REPORTING_DATE, DEFAULT_HISTORY_DATES, DEFAULT_LEAST_DATES, DEFAULT_SPREADS)


def term_contributions(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).term_contributions()


def envelope_term_gap(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).envelope_term_gap()


def envelope_excess_cells(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).envelope_excess_cells()


def aggregate_values_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).aggregate_values_by_bank()


def aggregate_values_by_bank_group(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).aggregate_values_by_bank_group()


def approx_distinct_banks(spark: SparkSession, root: str) -> DataFrame:
    return _evaluation(spark, root).approx_distinct_banks()


# -- streaming ---------------------------------------------------------------------

def _positions_glob(root: str) -> str:
    return f"{root.rstrip('/')}/positions.parquet*"


def model_reply_statements(spark: SparkSession, root: str) -> DataFrame:
    """The statement that a language model wrote for each aggregate it was asked for, or why there is none."""
    i = Inputs(spark, root)
    shared_dir(spark)
    return reply_statements(i.replies, i.catalog, i.mapping)
