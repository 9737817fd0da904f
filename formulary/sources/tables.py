"""Read the input tables with their declared schemas.

Tables are Parquet folders or files named after the table below a root
path.  Reading with the declared schema (never inferred) keeps types stable
across deliveries and lets Spark push filters and column pruning into the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formulary.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; known tables use their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Inputs:
    """The input tables of one delivery, read lazily."""

    spark: SparkSession
    root: str

    @property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.root, "equation_catalog")

    @property
    def mapping(self) -> DataFrame:
        return read_table(self.spark, self.root, "box_mapping")

    @property
    def members(self) -> DataFrame:
        return read_table(self.spark, self.root, "bank_members")

    @property
    def positions(self) -> DataFrame:
        return read_table(self.spark, self.root, "positions")

    @property
    def query_log(self) -> DataFrame:
        return read_table(self.spark, self.root, "query_log")

    @property
    def replies(self) -> DataFrame:
        return read_table(self.spark, self.root, "model_replies")
