"""Compare what stored summation SQL returns with computed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.operators.conditions import CONDITION_COLUMNS, condition_id, condition_sums, read_conditions
from formulary.schema import RESULT_AMOUNT


def stored_results(records: DataFrame, facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """The value that each record's ``sql_query`` returns over ``facts``, all answered by one join."""
    query = F.sha2("sql_query", 256).alias("query")
    read = read_conditions(records).select(query, *CONDITION_COLUMNS).checkpoint()
    sums = condition_sums(facts, read, mapping)
    results = read.select("query", condition_id().alias("condition_id")).join(sums, "condition_id")
    return records.where("sql_query IS NOT NULL").select("aggregate_name", query).join(results, "query", "left").select("aggregate_name", F.col("total").alias("stored_result"))


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Join stored results to computed ones; equal or both NULL matches."""
    c = computed.select("aggregate_name", F.col("aggregate_result").cast(RESULT_AMOUNT).alias("computed_result"))
    out = stored.join(c, "aggregate_name", "left")
    return out.select(
        "aggregate_name", "stored_result", "computed_result",
        F.col("stored_result").eqNullSafe(F.col("computed_result")).alias("matches"),
    )
