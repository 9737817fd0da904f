"""Inventory of the columns of the input tables, for choosing join dimensions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVENTORY_SCHEMA = "table_name string, col_name string, ordinal int, data_type string, shared boolean"


def schema_inventory(spark: SparkSession, root: str, tables=("positions", "box_mapping")) -> DataFrame:
    """Columns and simple types of the listed tables present below ``root``.

    Only file footers are read.  ``shared`` marks columns present in every
    listed table that exists.
    """
    schemas = {}
    for name in dict.fromkeys(tables):
        try:
            schemas[name] = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
        except AnalysisException:
            continue
    common = set.intersection(*[set(s.fieldNames()) for s in schemas.values()]) if schemas else set()
    rows = [
        (name, f.name, i, f.dataType.simpleString(), f.name in common)
        for name, schema in schemas.items()
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def inventory_json(inventory: DataFrame) -> DataFrame:
    """The inventory as one JSON text (one row, column ``inventory``)."""
    return inventory.agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("table_name", "ordinal", "col_name", "data_type", "shared"))))
        .alias("inventory")
    )
