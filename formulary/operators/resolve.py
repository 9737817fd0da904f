"""Resolve each aggregate's boxes against the box mapping.

The catalog side of every evaluation: which boxes an aggregate names, which
of them the mapping knows, the resulting status, and the envelope (the
per-dimension value lists the summation SQL filters on).  These frames scale
with the catalog and the mapping, never with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.functions import equations as eq
from formulary.operators.profile import latest_lines, profile_equations
from formulary.schema import DIMENSIONS

MAPPING_KEY_COLUMNS = ("box_code", "table_code", "row_code", "column_code", *DIMENSIONS)


def mapped_codes(mapping: DataFrame) -> DataFrame:
    """Distinct box codes known to the mapping."""
    return mapping.select("box_code").where(F.col("box_code").isNotNull()).distinct()


def catalog_status(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Latest definitions, profiled, with status, box count and missing boxes.

    status is the first that applies: empty (no box code), flow (a flow
    tag), unsupported (tokens are not a signed sum of products of constants,
    box terms and unnested signed sums of box terms), unmapped (no box in
    the mapping), partial (some box missing), ok.
    """
    latest = latest_lines(catalog)
    profiled = profile_equations(latest).withColumn(
        "supported", eq.is_supported_shape(F.col("original_equation"))
    )
    codes = profiled.select("aggregate_name", F.explode(F.array_distinct("box_codes")).alias("box_code"))
    known = mapped_codes(mapping).withColumn("_known", F.lit(True))
    missing = (
        codes.join(known, "box_code", "left")
        .where(F.col("_known").isNull())
        .groupBy("aggregate_name")
        .agg(F.array_sort(F.collect_list("box_code")).alias("missing_boxes"))
    )
    with_missing = profiled.join(missing, "aggregate_name", "left").withColumn(
        "missing_boxes", F.coalesce("missing_boxes", F.array().cast("array<string>"))
    )
    box_count = F.size(F.array_distinct("box_codes"))
    n_missing = F.size("missing_boxes")
    status = (
        F.when(box_count == 0, F.lit("empty"))
        .when(eq.has_flow_tag(F.col("aggfunction")), F.lit("flow"))
        .when(~F.col("supported"), F.lit("unsupported"))
        .when(n_missing == box_count, F.lit("unmapped"))
        .when(n_missing > 0, F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
    return with_missing.select(
        "*", status.alias("status"), box_count.cast("int").alias("box_count")
    )


def resolution_status(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Status and missing boxes of every latest definition."""
    return catalog_status(catalog, mapping).select("aggregate_name", "status", "box_count", "missing_boxes")


def mapping_rows(mapping: DataFrame) -> DataFrame:
    """Distinct mapping rows, ``dps`` ignored."""
    return mapping.select(*MAPPING_KEY_COLUMNS).where(F.col("box_code").isNotNull()).distinct()


def resolve_status_boxes(status: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapping rows of each aggregate's distinct box codes (from a status frame)."""
    codes = status.select("aggregate_name", F.explode(F.array_distinct("box_codes")).alias("box_code"))
    return codes.join(mapping_rows(mapping), "box_code").select(
        "aggregate_name", *MAPPING_KEY_COLUMNS
    )


def resolve_boxes(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per latest aggregate and distinct mapping row of its boxes."""
    latest = profile_equations(latest_lines(catalog))
    return resolve_status_boxes(latest, mapping)


def envelopes_of(resolved: DataFrame) -> DataFrame:
    """Per aggregate, the sorted distinct values of each dimension, or NULL.

    A dimension is constrained only when every resolved row holds a value
    there; a sibling box that leaves it NULL keeps it unconstrained.
    """
    aggs = [
        F.when(F.count(d) == F.count(F.lit(1)), F.array_sort(F.collect_set(d))).alias(d)
        for d in DIMENSIONS
    ]
    return resolved.groupBy("aggregate_name").agg(*aggs)


def dimension_envelopes(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """The envelope of every latest aggregate with at least one resolved row."""
    return envelopes_of(resolve_boxes(catalog, mapping))


def catalog_class_counts(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Latest definitions counted by class and status."""
    return (
        catalog_status(catalog, mapping)
        .groupBy("execution_order", "status")
        .agg(F.count(F.lit(1)).alias("aggregates"))
    )


def box_usage(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per mapped box: latest aggregates using it and its term occurrences."""
    latest = profile_equations(latest_lines(catalog))
    used = (
        latest.select("aggregate_name", F.explode("box_codes").alias("box_code"))
        .groupBy("box_code")
        .agg(F.count_distinct("aggregate_name").alias("aggregates"), F.count(F.lit(1)).alias("occurrences"))
    )
    return (
        mapped_codes(mapping)
        .join(used, "box_code", "left")
        .select(
            "box_code",
            F.coalesce("aggregates", F.lit(0)).cast("bigint").alias("aggregates"),
            F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        )
    )


def validate_box_mapping(mapping: DataFrame) -> DataFrame:
    """Boxes whose mapping is repeated, conflicting or selects on no dimension."""
    cols = [c for c in mapping.columns if c != "dps"]
    all_null = F.lit(True)
    for d in DIMENSIONS:
        all_null = all_null & F.col(d).isNull()
    per_row = mapping.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_box = per_row.groupBy("box_code").agg(
        F.sum("copies").alias("row_count"),
        F.max("copies").alias("max_copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(all_null.cast("int")).alias("any_empty"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("max_copies") > 1, F.lit("duplicate_rows")),
            F.when(F.col("distinct_rows") > 1, F.lit("conflicting_rows")),
            F.when(F.col("any_empty") == 1, F.lit("no_dimension")),
        )
    )
    return per_box.select(
        "box_code", F.explode(problems).alias("problem"), F.col("row_count").cast("bigint").alias("row_count")
    )


def bank_group_overlap(members: DataFrame) -> DataFrame:
    """Banks listed under two or more distinct bank groups."""
    return (
        members.select("bank_group", "bank")
        .distinct()
        .groupBy("bank")
        .agg(F.array_sort(F.collect_list("bank_group")).alias("bank_groups"))
        .select("bank", "bank_groups", F.size("bank_groups").cast("int").alias("group_count"))
        .where(F.col("group_count") >= 2)
    )
