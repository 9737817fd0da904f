"""The stored-query log: newest records and appends with schema evolution.

The log is a catalog table appended run after run.  Before rows with a new
column (``status``) are appended, the table itself gains that column: every
reader sees it, old rows hold NULL there, and no existing file is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.schema import QUERY_LOG_SCHEMA

LOG_COLUMNS = tuple(f.name for f in QUERY_LOG_SCHEMA.fields)


def latest_query_records(log: DataFrame) -> DataFrame:
    """Newest record per (aggregate_name, reporting_date).

    Newest means the largest prompt_version (NULL lowest), then the latest
    created_at, then the largest record_id.  Computed as a max over a struct
    so partial aggregation runs before the shuffle: a pair stored thousands
    of times never gathers its rows in one task.
    """
    rank = F.struct(
        F.col("prompt_version").isNotNull().alias("_has_version"),
        F.col("prompt_version").alias("_version"),
        F.col("created_at").alias("_created"),
        F.col("record_id").alias("_id"),
        *[F.col(c).alias("v_" + c) for c in LOG_COLUMNS],
    )
    best = log.where(F.col("aggregate_name").isNotNull()).groupBy("aggregate_name", "reporting_date").agg(
        F.max(rank).alias("_b")
    )
    return best.select(
        "aggregate_name", "reporting_date",
        *[F.col("_b.v_" + c).alias(c) for c in
          ("record_id", "equation_profile", "sql_query", "prompt_version", "created_at", "category")],
    )


def new_log_rows(records: DataFrame, first_id: F.Column, created_at: dt.datetime) -> DataFrame:
    """Log rows for a run's records (from summation_sql_records).

    ``record_id`` is ``first_id`` (a scalar column such as the log's current
    maximum) plus one plus a per-partition increasing id, so new ids are
    unique and above every existing one without gathering the records in one
    task.  Callers checkpoint the rows before appending so ids stay fixed.
    """
    return records.select(
        (first_id + 1 + F.monotonically_increasing_id()).cast("bigint").alias("record_id"),
        "aggregate_name",
        F.to_json("equation").alias("equation_profile"),
        "sql_query",
        "reporting_date",
        F.lit(None).cast("int").alias("prompt_version"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("category"),
        "status",
    )


def create_log(records: DataFrame, path: str) -> str:
    """Create a log table with some records, its files in the new folder ``path``; returns its name."""
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    records.write.option("path", path).saveAsTable(name)
    return name


def append_records(log_table: str, rows: DataFrame) -> None:
    """Append rows to the log table, which first gains the columns that it lacks.

    Columns that only the table has are NULL in the new rows.
    """
    spark = rows.sparkSession
    known = spark.table(log_table).columns
    new = [f for f in rows.schema.fields if f.name not in known]
    if new:
        spark.sql(f"ALTER TABLE {log_table} ADD COLUMNS ({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in new)})")
    table = spark.table(log_table)
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema]
    rows.select(*columns).write.insertInto(log_table)
