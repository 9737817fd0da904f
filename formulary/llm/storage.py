"""Tables and folders in the shared folder, so that work survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formulary.session import fresh_subdir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps start from the written table: a lost executor costs only its own
    running tasks, and no step before this one runs again.
    """
    path = fresh_subdir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table of the delivery folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with a unique row number, written once so that the numbers stay the same."""
    return stored(docs.withColumn(column, F.monotonically_increasing_id()), "numbered")
