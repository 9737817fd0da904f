"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 dimension columns of the box mapping and of the positions table, in
# their canonical order (the order of predicates in generated SQL).
DIMENSIONS: tuple[str, ...] = (
    "met", "cud", "bas", "cps", "rcp", "rpr", "mcb", "cls", "cpz",
    "ifp", "mbc", "mca", "mce", "mcg", "mcj", "mcq", "mcy", "mpt",
)

CATALOG_TEXT_COLUMNS: tuple[str, ...] = (
    "aggregate_name", "description", "equation", "functions_used", "frequency",
)

# Header of a catalog CSV file as delivered, and the snake-case names it maps to.
CATALOG_CSV_HEADER: tuple[str, ...] = (
    "AGGREGATE_NAME", "DESCRIPTION", "EQUATION", "Functions used", "FREQUENCY",
)

EQUATION_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("aggregate_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("equation", T.StringType()),
        T.StructField("functions_used", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BOX_MAPPING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("box_code", "table_code", "row_code", "column_code")]
    + [T.StructField(d, T.StringType()) for d in DIMENSIONS]
    + [T.StructField("dps", T.StringType())]
)

BANK_MEMBERS_SCHEMA = T.StructType(
    [T.StructField("bank_group", T.StringType()), T.StructField("bank", T.StringType())]
)

POSITION_AMOUNT = T.DecimalType(18, 2)
RESULT_AMOUNT = T.DecimalType(38, 2)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("position_id", T.LongType()),
        T.StructField("bank", T.StringType()),
        T.StructField("reporting_date", T.DateType()),
    ]
    + [T.StructField(d, T.StringType()) for d in DIMENSIONS]
    + [
        T.StructField("position", POSITION_AMOUNT),
        T.StructField("received_at", T.TimestampType()),
    ]
)

QUERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("aggregate_name", T.StringType()),
        T.StructField("equation_profile", T.StringType()),
        T.StructField("sql_query", T.StringType()),
        T.StructField("reporting_date", T.DateType()),
        T.StructField("prompt_version", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("category", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "equation_catalog": EQUATION_CATALOG_SCHEMA,
    "box_mapping": BOX_MAPPING_SCHEMA,
    "bank_members": BANK_MEMBERS_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
}

POSITION_COLUMNS: tuple[str, ...] = tuple(f.name for f in POSITIONS_SCHEMA.fields)
