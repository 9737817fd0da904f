"""Run the whole chain on tables known by name: profile, store SQL, save values.

Inputs and results stand in one database and are only ever read and saved by table name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formulary.operators.evaluate import CatalogEvaluation
from formulary.operators.profile import profile_latest
from formulary.operators.sqltext import summation_sql_records
from formulary.session import shared_dir
from formulary.sources import query_log as ql

PROFILES, QUERIES, VALUES = "equation_profiles", "stored_queries", "catalog_values"


def replace_table(rows: DataFrame, name: str) -> None:
    """Save rows under a new name first, then put the table in the old one's place.

    A run that fails while it writes leaves the old table as it was.
    """
    spark = rows.sparkSession
    fresh = f"{name}_{uuid.uuid4().hex[:12]}"
    rows.write.saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")


def replace_date(values: DataFrame, name: str) -> None:
    """Save the values of the dates in ``values``; other dates in the table stay as they are."""
    spark = values.sparkSession
    if not spark.catalog.tableExists(name):
        values.limit(0).write.partitionBy("reporting_date").saveAsTable(name)
    in_order = values.select(*spark.table(name).columns)
    in_order.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(name)


def run_on_tables(spark: SparkSession, database: str, date: dt.date) -> DataFrame:
    """Profile the catalog, store every summation's SQL and save all values on ``date``.

    Reads ``equation_catalog``, ``box_mapping``, ``bank_members`` and ``positions`` of the database.
    ``equation_profiles`` is replaced, ``stored_queries`` appended to (an older table first gains the
    columns that it lacks), and ``catalog_values`` replaced for this date alone.  Returned is one row
    per latest definition, read back from these three tables.  Running again gives the same rows.
    """
    shared_dir(spark)
    catalog, mapping, members, positions = (
        spark.table(f"{database}.{name}") for name in ("equation_catalog", "box_mapping", "bank_members", "positions")
    )
    profiles, queries, values = (f"{database}.{name}" for name in (PROFILES, QUERIES, VALUES))
    replace_table(profile_latest(catalog), profiles)

    records = summation_sql_records(catalog, mapping, members, None, date, f"{database}.positions")
    records = records.withColumn("created_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    if spark.catalog.tableExists(queries):
        ql.append_records(queries, records)
    else:
        records.write.saveAsTable(queries)

    replace_date(CatalogEvaluation(catalog, mapping, members, positions, [date]).catalog_values(), values)

    on_date = F.col("reporting_date") == F.lit(date)
    newest = spark.table(queries).where(on_date).groupBy("aggregate_name").agg(F.max_by("sql_query", "created_at").alias("sql_query"))
    return (
        spark.table(profiles).select("aggregate_name", "execution_order")
        .join(spark.table(values).where(on_date), "aggregate_name", "left")
        .join(newest, "aggregate_name", "left")
        .select("aggregate_name", F.lit(date).alias("reporting_date"), "execution_order", "status", "sql_query", "term_result", "envelope_result")
    )
