"""Jobs over the fact table (positions): copies, filters, cells and checks.

Positions is the one table that grows with the data.  Every job here keeps
filters on stored columns (so they reach the Parquet scan), selects only the
columns it needs, and removes re-delivered copies with one shuffle hashed
on ``position_id``.  Copies are equal in every column, so after that shuffle
puts them side by side a ``distinct`` over the projected columns keeps
exactly one row per fact.  The id key has no skew however uneven banks or
dates are, and copies are too rare (and too scattered) for a map-side
pre-aggregation to pay for hashing every wide row twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.schema import DIMENSIONS, POSITION_COLUMNS, RESULT_AMOUNT

CELL_KEYS = ("reporting_date", "bank", *DIMENSIONS)


def as_date(value: str | dt.date) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def drop_copies(rows: DataFrame) -> DataFrame:
    """One row per position_id of rows whose copies are equal in every column."""
    return rows.repartition("position_id").distinct()


def distinct_positions(positions: DataFrame) -> DataFrame:
    """One row per position_id; copies are equal in every column."""
    return drop_copies(positions.select(*POSITION_COLUMNS))


def positions_on_date(positions: DataFrame, date: str | dt.date) -> DataFrame:
    """Every positions row on one reporting date, copies included."""
    return positions.where(F.col("reporting_date") == as_date(date))


def positions_on_dates(positions: DataFrame, dates: Iterable[str | dt.date]) -> DataFrame:
    """Positions rows on any of a short list of dates (pushed into the scan)."""
    return positions.where(F.col("reporting_date").isin([d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]))


def member_banks(members: DataFrame, groups: Iterable[str] | DataFrame) -> DataFrame:
    """Distinct banks listed under any of the given groups."""
    if not isinstance(groups, DataFrame):
        spark = members.sparkSession
        groups = spark.createDataFrame([(g,) for g in groups], "bank_group string")
    return members.join(groups.select("bank_group").distinct(), "bank_group", "left_semi").select("bank").distinct()


def positions_for_banks(positions: DataFrame, members: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Positions rows whose bank is a member of any listed group.

    An empty group list returns every row.  A semi join keeps each row once
    however many groups list its bank.
    """
    groups = list(groups)
    if not groups:
        return positions.select(*POSITION_COLUMNS)
    spark = positions.sparkSession
    return positions_for_bank_groups(positions, members, spark.createDataFrame([(g,) for g in groups], "bank_group string"))


def positions_for_bank_groups(positions: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """As :func:`positions_for_banks`, with the groups given as a DataFrame
    (column ``bank_group``); no groups return every row here too."""
    if groups.isEmpty():
        return positions.select(*POSITION_COLUMNS)
    banks = member_banks(members, groups)
    return positions.join(banks, "bank", "left_semi").select(*POSITION_COLUMNS)


def facts(positions: DataFrame, *extra: str) -> DataFrame:
    """Distinct facts with the columns the evaluations read.

    Filtering on a date before calling keeps the filter in the scan; the
    projection keeps only cell columns, so the copy removal shuffles narrow
    rows.
    """
    cols = ["position_id", *CELL_KEYS, "position", *extra]
    return drop_copies(positions.select(*cols))


def cells_of(fact_rows: DataFrame) -> DataFrame:
    """Sum facts into cells by date, bank and all 18 dimensions.

    A partial aggregate runs before the shuffle, so a hot bank or date sends
    at most one row per cell and map task across the network.
    """
    return fact_rows.groupBy(*CELL_KEYS).agg(
        F.sum("position").cast(RESULT_AMOUNT).alias("cell_total"),
        F.count(F.lit(1)).alias("fact_count"),
    )


def position_cells(positions: DataFrame) -> DataFrame:
    """Cells of all facts with a reporting date."""
    return cells_of(facts(positions.where(F.col("reporting_date").isNotNull())))


def position_quarantine(positions: DataFrame) -> DataFrame:
    """Facts that cannot be used: no bank, no date or no position."""
    reason = (
        F.when(F.col("bank").isNull(), F.lit("no_bank"))
        .when(F.col("reporting_date").isNull(), F.lit("no_date"))
        .when(F.col("position").isNull(), F.lit("no_position"))
    )
    bad = drop_copies(positions.select("position_id", "bank", "reporting_date", "position", "received_at"))
    return bad.where(reason.isNotNull()).select(
        "position_id", reason.alias("reason"), "bank", "reporting_date", "position", "received_at"
    )


def clean_positions(positions: DataFrame) -> DataFrame:
    """Usable facts: one per position_id with bank, date and position set."""
    usable = positions.where(
        F.col("bank").isNotNull() & F.col("reporting_date").isNotNull() & F.col("position").isNotNull()
    )
    return drop_copies(usable.select(*POSITION_COLUMNS))


def late_positions(positions: DataFrame, days: int = 60) -> DataFrame:
    """Facts received after the start of the day ``days`` after their date."""
    cutoff = F.date_add("reporting_date", days).cast("timestamp")
    late = positions.where(F.col("reporting_date").isNotNull() & (F.col("received_at") > cutoff))
    return drop_copies(late.select("position_id", "bank", "reporting_date", "received_at")).select(
        "position_id", "bank", "reporting_date", "received_at",
        F.datediff(F.to_date("received_at"), F.col("reporting_date")).cast("int").alias("days_late"),
    )


def bank_date_coverage(positions: DataFrame) -> DataFrame:
    """Facts per reporting bank and date, with zero rows for silent dates.

    The grid is banks x dates, two small lists.  Copies do not change them, so
    they come straight from the table, without the shuffle that removes copies.
    """
    f = drop_copies(positions.select("position_id", "bank", "reporting_date", "position"))
    reported = (
        f.where(F.col("bank").isNotNull() & F.col("reporting_date").isNotNull())
        .groupBy("bank", "reporting_date")
        .agg(F.count(F.lit(1)).alias("fact_count"), F.sum("position").cast(RESULT_AMOUNT).alias("total_position"))
    )
    banks = positions.where(F.col("bank").isNotNull()).select("bank").distinct()
    dates = positions.where(F.col("reporting_date").isNotNull()).select("reporting_date").distinct()
    grid = banks.crossJoin(dates)
    return grid.join(reported, ["bank", "reporting_date"], "left").select(
        "bank", "reporting_date",
        F.coalesce("fact_count", F.lit(0)).cast("bigint").alias("fact_count"),
        "total_position",
    )


def unknown_members(positions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Dimension values found in facts but in no mapping row of that dimension.

    Facts are unpivoted into (dimension, member) pairs and pre-aggregated per
    pair before the anti join against the mapping's own pairs.
    """
    f = drop_copies(positions.select("position_id", *DIMENSIONS))
    stack = "stack({n}, {args}) as (dimension, member)".format(
        n=len(DIMENSIONS), args=", ".join(f"'{d}', {d}" for d in DIMENSIONS)
    )
    fact_members = (
        f.selectExpr(stack)
        .where(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(F.count(F.lit(1)).alias("fact_count"))
    )
    mapped = mapping.selectExpr(stack).where(F.col("member").isNotNull()).distinct()
    return fact_members.join(mapped, ["dimension", "member"], "left_anti").select(
        "dimension", "member", F.col("fact_count").cast("bigint")
    )
