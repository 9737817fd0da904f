"""Jobs on banks' returns: fill in for banks that are late, and find returns that break with a bank's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formulary.operators import facts as fx
from formulary.operators.evaluate import CatalogEvaluation, term_sums
from formulary.operators.matching import select_boxes
from formulary.schema import RESULT_AMOUNT


def flash_estimates(ev: CatalogEvaluation, date: dt.date, known_at: dt.datetime, reach_days: int) -> DataFrame:
    """Every ok aggregate on ``date`` from the facts known so far, without and with stand-ins.

    A bank without facts on ``date`` is represented by those of its latest date within ``reach_days``
    before.  Facts are first cut down to one date for each bank, so history is read but not
    shuffled.  ``missing_banks`` counts the banks whose stand-in facts reach the aggregate.
    """
    known = ev.positions.where(F.col("reporting_date").between(F.lit(date - dt.timedelta(days=reach_days)), F.lit(date)) & (F.col("received_at") <= F.lit(known_at)))
    last = known.where("bank IS NOT NULL").groupBy("bank").agg(F.max("reporting_date").alias("last_date")).checkpoint()
    used = known.join(last, "bank", "left").where((F.col("reporting_date") == F.lit(date)) | (F.col("reporting_date") == F.col("last_date")))
    facts = fx.facts(used).withColumn("stands_in", F.col("reporting_date") != F.lit(date)).withColumn("reporting_date", F.lit(date))
    cells = facts.groupBy(*fx.CELL_KEYS, "stands_in").agg(F.sum("position").cast(RESULT_AMOUNT).alias("estimated_total"))
    cells = cells.withColumn("reported_total", F.when(~F.col("stands_in"), F.col("estimated_total")))
    selected = select_boxes(cells.join(ev.bank_groups, "bank", "left"), keys=ev.box_keys).select(
        "box_code", "reporting_date", "bank", "bank_groups_of_bank", "stands_in", "reported_total", "estimated_total"
    ).checkpoint()

    terms = ev.occurrences.select("aggregate_name", "bank_group", "box_code").distinct()
    absent = selected.where("stands_in").select("box_code", "bank", "bank_groups_of_bank").distinct()
    reached = F.col("bank_group").isNull() | F.coalesce(F.array_contains("bank_groups_of_bank", F.col("bank_group")), F.lit(False))
    missing = terms.join(absent, "box_code").where(reached).groupBy("aggregate_name").agg(F.count_distinct("bank").alias("missing_banks"))

    sums = term_sums(selected, reported="reported_total", estimated="estimated_total").checkpoint()
    out = ev.status.where("status = 'ok'").select("aggregate_name", F.lit(date).alias("reporting_date"))
    dates = ev.catalog.sparkSession.createDataFrame([(date,)], "reporting_date date")
    for state in ("reported", "estimated"):
        values = ev.with_term_values(sums.withColumnRenamed(state, "box_value"), dates).term_results
        out = out.join(values.select("aggregate_name", F.col("term_result").alias(state + "_result")), "aggregate_name", "left")
    return out.join(missing, "aggregate_name", "left").select(
        "aggregate_name", "reporting_date", "reported_result", "estimated_result", F.coalesce("missing_banks", F.lit(0)).cast("long").alias("missing_banks")
    )


def _middle(values: Column) -> Column:
    """Twice the median of a list of amounts, which is exact."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))).cast(RESULT_AMOUNT)


def implausible_returns(positions: DataFrame, mapping: DataFrame, date: dt.date, n_dates: int, least_dates: int, spreads: int) -> DataFrame:
    """Banks' box values on ``date`` that are further from their usual value than ``spreads`` times its usual spread.

    The usual value is the median over the ``n_dates`` dates before, the usual spread the median distance
    from it.  Pairs of bank and box with fewer than ``least_dates`` values there are not judged.
    A bank that no longer reports a box counts as reporting zero.  Medians are compared exactly.
    """
    before = positions.where(F.col("reporting_date") < F.lit(date)).select("reporting_date").distinct().orderBy(F.desc("reporting_date")).limit(n_dates)
    dates = [date, *(r.reporting_date for r in before.collect())]
    reported = fx.positions_on_dates(positions, dates).where("bank IS NOT NULL AND position IS NOT NULL")
    values = select_boxes(fx.cells_of(fx.facts(reported)), mapping).groupBy("bank", "box_code", "reporting_date").agg(F.sum("cell_total").cast(RESULT_AMOUNT).alias("value"))
    now = F.col("reporting_date") == F.lit(date)
    pairs = values.groupBy("bank", "box_code").agg(
        F.collect_list(F.when(~now, F.col("value"))).alias("history"), F.coalesce(F.max(F.when(now, F.col("value"))), F.lit(0)).cast(RESULT_AMOUNT).alias("current_value")
    ).where(F.size("history") >= least_dates)

    def distance(value: Column) -> Column:
        return F.abs(value + value - F.col("middle")).cast(RESULT_AMOUNT)

    # ``middle`` is twice the usual value and ``spread`` four times the usual spread.
    judged = pairs.withColumn("middle", _middle(F.col("history"))).withColumn("spread", _middle(F.transform("history", distance)))
    return judged.where(2 * distance(F.col("current_value")) > spreads * F.col("spread")).select(
        "bank", "box_code", F.lit(date).alias("reporting_date"), "current_value",
        (F.col("middle").cast("double") / 2).alias("usual_value"), (F.col("spread").cast("double") / 4).alias("usual_spread"), F.size("history").alias("history_dates"),
    )
