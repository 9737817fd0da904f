"""Read catalog CSV files (header row) into typed catalog lines.

Files are read with an explicit all-string schema, never inferred; quoted
fields may hold commas, quotes and line breaks, so each file is parsed as a
whole (multi-line mode) and keeps its lines in file order.  ``seq`` numbers
lines across files in the given load order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formulary.schema import CATALOG_CSV_HEADER, CATALOG_TEXT_COLUMNS

CSV_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in CATALOG_CSV_HEADER])


def snake_case(name: str) -> str:
    """Lower snake case of a header name (``Functions used`` -> ``functions_used``)."""
    out = []
    for ch in name.strip():
        out.append(ch.lower() if ch.isalnum() else "_")
    return "_".join(p for p in "".join(out).split("_") if p)


def read_equation_csv(spark: SparkSession, files: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Read catalog files given as ``(path, source_file)`` pairs in load order.

    Returns the catalog lines (seq, five text columns, source_file) and the
    number of lines read per file.  Empty unquoted fields read as NULL, a
    quoted empty field as the empty string, and text keeps its spaces.
    """
    frames = []
    for order, (path, source) in enumerate(files):
        df = (
            spark.read.schema(CSV_SCHEMA)
            .option("header", "true")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path)
        )
        renamed = df.select(*[F.col(f"`{h}`").alias(snake_case(h)) for h in CATALOG_CSV_HEADER])
        # A multi-line CSV file is one unsplit partition, so the low bits of
        # the increasing id are the line's index within its file.
        frames.append(
            renamed.withColumn("source_file", F.lit(source))
            .withColumn("_file", F.lit(order))
            .withColumn("_line", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        )
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    counts = lines.groupBy("_file", "source_file").agg(F.count(F.lit(1)).alias("lines_read"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("lines_read").over(before), F.lit(0)).alias("_offset"))
    catalog = lines.join(F.broadcast(offsets), "_file").select(
        (F.col("_offset") + F.col("_line") + 1).cast("bigint").alias("seq"), *CATALOG_TEXT_COLUMNS, "source_file"
    )
    return catalog, counts.select("source_file", "lines_read")
