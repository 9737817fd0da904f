"""Match facts (or cells of facts) to boxes and to aggregate envelopes.

Box selection
    A mapping row selects a fact when the fact equals every non-NULL
    dimension of the row.  The set of non-NULL dimensions is the row's
    *mask*; a mapping has few distinct masks (leaf cells, row and column
    totals, grand totals per form).  Each fact is expanded once per mask
    that fits inside its own non-NULL dimensions and joined to the mapping
    rows by mask and values.  Both are held in two 64-bit digests, so that an
    expanded fact is two numbers, not 18 texts.  The mapping side is broadcast,
    so expanded facts are never shuffled, and the cost is facts x fitting masks,
    not facts x boxes.  A box with several rows counts a fact once: a match is
    kept only from the first of the box's rows that selects the fact.

Envelope selection
    An aggregate's envelope constrains some dimensions to value lists; a
    fact matches when each constrained value is in its list.  For sums, every
    combination of an envelope's values is listed, and facts meet the combinations
    as they meet boxes; only totals that some envelope asks for are shuffled.
    For pairs of facts and envelopes, and for envelopes of too many combinations,
    each envelope is keyed on one constrained dimension, the one whose values are rarest in
    the mapping, and the remaining dimensions are checked as a residual
    condition after an equi-join on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formulary.operators.common import dims_mask
from formulary.schema import DIMENSIONS

#: Masks are looked up by the first half of a fact's non-NULL dimensions; the other half is compared.
FIRST_HALF = (1 << len(DIMENSIONS) // 2) - 1
DIGESTS = ("_digest", "_second")
#: Envelopes with more combinations of values than this are not listed.
LISTED_COMBINATIONS = 1 << 13


def _value_hashes() -> dict[str, Column]:
    """For each digest and dimension a hash of the value."""
    return {f"{name}_{i}": F.xxhash64(F.lit(name), F.lit(i), F.col(d)) for name in DIGESTS for i, d in enumerate(DIMENSIONS)}


def _digest(name: str, mask: Column) -> Column:
    """The digest of a mask and of the row's values in it, from the row's :func:`_value_hashes`.

    Shifting a dimension's bit to the sign and back gives all ones if it is set, else zero.
    """
    out = bits = mask.cast("long")
    for i in range(len(DIMENSIONS)):
        out = out.bitwiseXOR(F.shiftright(F.shiftleft(bits, 63 - i), 63).bitwiseAND(F.col(f"{name}_{i}")))
    return out


def box_keys(mapping: DataFrame) -> DataFrame:
    """Distinct mapping rows with their mask and the digests of mask and values for the join.

    ``_earlier`` holds the box's rows ordered before this one; a fact also
    selected by one of them is counted through that earlier row instead.
    """
    rows = (
        mapping.select("box_code", *DIMENSIONS)
        .where(F.col("box_code").isNotNull())
        .distinct()
        .withColumn("_mask", dims_mask())
        .withColumns(_value_hashes())
        .withColumns({name: _digest(name, F.col("_mask")) for name in DIGESTS})
    )
    before = Window.partitionBy("box_code").orderBy("_mask", *DIMENSIONS).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("box_code", "_mask", *DIGESTS, F.collect_list(F.struct("_mask", "_second")).over(before).alias("_earlier"))


def _on_fitting_masks(rows: DataFrame, masks: DataFrame) -> DataFrame:
    """Each row once per distinct ``_mask`` of ``masks`` that fits inside its non-NULL dimensions.

    Adds ``_filled``, the row's own mask, and its :func:`_value_hashes`.
    """
    halves = masks.sparkSession.range(FIRST_HALF + 1).select(F.col("id").cast("int").alias("_half"))
    inside = F.col("_mask").bitwiseAND(F.lit(FIRST_HALF)).bitwiseAND(F.bitwise_not("_half")) == 0
    fitting = masks.select("_mask").distinct().join(F.broadcast(halves), inside).groupBy("_half").agg(F.collect_list("_mask").alias("_masks"))
    filled = rows.withColumns({"_filled": dims_mask(), **_value_hashes()}).withColumn("_half", F.col("_filled").bitwiseAND(F.lit(FIRST_HALF)))
    expanded = filled.join(F.broadcast(fitting), "_half").withColumn("_mask", F.explode("_masks")).drop("_half", "_masks")
    return expanded.where(F.col("_mask").bitwiseAND(F.bitwise_not("_filled")) == 0)


def select_boxes(rows: DataFrame, mapping: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Pair each row of ``rows`` (facts or cells) with every box selecting it.

    ``rows`` must carry the 18 dimension columns and may be a stream.  Pass the
    mapping, or its precomputed :func:`box_keys`.  The result has the columns of
    ``rows`` plus ``box_code``; each (row, box) pair appears once.
    """
    if keys is None:
        keys = box_keys(mapping)
    expanded = _on_fitting_masks(rows, keys).withColumn("_digest", _digest("_digest", F.col("_mask")))
    # The mapping is small beside the facts: sent to every task, it spares writing the expanded rows to disk.
    repeated = F.size("_earlier") > 0
    row_id = F.xxhash64("box_code", *DIGESTS)
    boxes = keys.select("box_code", "_digest", F.col("_second").alias("_expected"), F.when(repeated, row_id).alias("_row"))
    # Written as a difference, the second digest is compared after the join on the first, whose key stays one number.
    joined = expanded.join(F.broadcast(boxes), "_digest").where(_digest("_second", F.col("_mask")).bitwiseXOR(F.col("_expected")) == 0)
    earlier = keys.where(repeated).select(row_id.alias("_row"), F.explode("_earlier").alias("_before"))
    before = F.col("_before._mask")
    selects = (before.bitwiseAND(F.bitwise_not("_filled")) == 0) & (_digest("_second", before).bitwiseXOR(F.col("_before._second")) == 0)
    first = joined.join(F.broadcast(earlier), (joined["_row"] == earlier["_row"]) & selects, "left_anti")
    return first.select(*rows.columns, "box_code")


def broadest_rows(mapping: DataFrame) -> DataFrame:
    """Distinct mapping rows without those whose facts a broader row selects too.

    They select the same facts as the whole mapping, with fewer masks to try.  A row is
    within another if that one selects it as it would a fact.  ``box_code`` names the row here.
    """
    rows = mapping.where(F.col("box_code").isNotNull()).select(*DIMENSIONS).distinct()
    rows = rows.withColumn("box_code", F.sha2(F.to_json(F.struct(*DIMENSIONS)), 256))
    within = select_boxes(rows.withColumnRenamed("box_code", "_inner"), rows).where("_inner != box_code")
    return rows.join(within.select(F.col("_inner").alias("box_code")), "box_code", "left_anti")


def bank_group_lists(members: DataFrame) -> DataFrame:
    """Per bank, the sorted distinct groups listing it."""
    return (
        members.select("bank", "bank_group")
        .distinct()
        .groupBy("bank")
        .agg(F.array_sort(F.collect_list("bank_group")).alias("bank_groups_of_bank"))
    )


def _unpivot(df: DataFrame, key: str, value: str, *keep: str) -> DataFrame:
    """One row per (kept columns, dimension index, value of that dimension)."""
    args = ", ".join(f"{i}, {d}" for i, d in enumerate(DIMENSIONS))
    return df.selectExpr(*keep, f"stack({len(DIMENSIONS)}, {args}) as ({key}, {value})")


def key_dimension_scores(mapping: DataFrame) -> DataFrame:
    """Distinct non-NULL values per dimension in the mapping.

    A dimension with many distinct values splits facts finely, so it makes
    a selective join key.  One small row per dimension.
    """
    pairs = _unpivot(mapping, "_kdim", "_v").where(F.col("_v").isNotNull())
    return pairs.groupBy("_kdim").agg(F.count_distinct("_v").cast("double").alias("_spread"))


def envelope_keys(envelopes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Choose each envelope's key dimension and explode its values.

    Input: one row per aggregate with ``bank_groups`` and the 18 envelope
    arrays.  The key is the constrained dimension with the highest ratio of
    distinct mapping values to envelope values, i.e. the one expected to
    select the fewest facts per key value.  Output: one row per key value
    (``_kdim`` index, ``_kval``) with the envelope for the residual check;
    envelopes with no constrained dimension come back with ``_kdim`` NULL.
    """
    constrained = _unpivot(envelopes, "_kdim", "_vals", "aggregate_name").where(F.col("_vals").isNotNull())
    scored = constrained.join(F.broadcast(key_dimension_scores(mapping)), "_kdim", "left").withColumn(
        "_score", F.coalesce("_spread", F.lit(0.0)) / F.greatest(F.size("_vals"), F.lit(1))
    )
    w = Window.partitionBy("aggregate_name").orderBy(F.col("_score").desc(), F.col("_kdim"))
    best = scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    keys = best.select("aggregate_name", F.col("_kdim").cast("int").alias("_kdim"),
                       F.explode("_vals").alias("_kval"))
    return envelopes.join(keys, "aggregate_name", "left")


def _env_residual(prefix: str) -> Column:
    cond = F.lit(True)
    for d in DIMENSIONS:
        env = F.col(prefix + d)
        cond = cond & (env.isNull() | F.coalesce(F.array_contains(env, F.col(d)), F.lit(False)))
    return cond


def bank_selected() -> Column:
    """Whether an envelope's ``bank_groups`` are none, or one of them lists the bank."""
    return (F.size("bank_groups") == 0) | F.coalesce(
        F.arrays_overlap("bank_groups", "bank_groups_of_bank"), F.lit(False)
    )


def split_envelopes(envelopes: DataFrame, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into keyed rows and open ones (no constrained dimension)."""
    keyed = envelope_keys(envelopes.select("aggregate_name", "bank_groups", *DIMENSIONS), mapping)
    keyed = keyed.select(
        "aggregate_name", "bank_groups", "_kdim", "_kval", *[F.col(d).alias("_env_" + d) for d in DIMENSIONS]
    )
    with_key = keyed.where(F.col("_kdim").isNotNull())
    open_env = keyed.where(F.col("_kdim").isNull()).select("aggregate_name", "bank_groups")
    return with_key, open_env


def envelope_masks(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``_mask``: the bit set of their constrained dimensions."""
    return envelopes.withColumn("_mask", dims_mask())


def is_listed() -> Column:
    """Whether an envelope's combinations of values are few enough to list them."""
    n = F.lit(1.0)
    for d in DIMENSIONS:
        n = n * F.greatest(F.size(d), F.lit(1))
    return n <= LISTED_COMBINATIONS


def envelope_combinations(envelopes: DataFrame) -> DataFrame:
    """A row for each combination of values that an envelope selects: its ``_mask`` and digests."""
    for d in DIMENSIONS:
        envelopes = envelopes.withColumn(d, F.explode_outer(d))
    listed = envelopes.withColumns({"_mask": dims_mask(), **_value_hashes()})
    return listed.drop(*DIMENSIONS).withColumns({name: _digest(name, F.col("_mask")) for name in DIGESTS}).drop(*_value_hashes())


def combination_points(combinations: DataFrame) -> DataFrame:
    """The distinct combinations, each with a number, ``_point``."""
    return combinations.select("_mask", *DIGESTS).distinct().withColumn("_point", F.monotonically_increasing_id())


def combination_totals(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Cells totalled per (date, bank groups) on each numbered combination that they hold.

    The combinations grow with the catalog only, so they are sent to every task, and
    cells are summed there before the totals are shuffled.
    """
    wanted = points.select("_point", "_digest", F.col("_second").alias("_expected"))
    cells = cells.select("reporting_date", "bank_groups_of_bank", "cell_total", *DIMENSIONS)
    expanded = _on_fitting_masks(cells, points).withColumn("_digest", _digest("_digest", F.col("_mask")))
    found = expanded.join(F.broadcast(wanted), "_digest").where(_digest("_second", F.col("_mask")).bitwiseXOR(F.col("_expected")) == 0)
    return found.groupBy("reporting_date", "bank_groups_of_bank", "_point").agg(F.sum("cell_total").alias("cell_total"))


def envelope_totals(cells: DataFrame, masks: DataFrame) -> DataFrame:
    """Cells totalled on each envelope mask they can fall in.

    An envelope only looks at its constrained dimensions and at the bank's
    groups, so cells are expanded once per envelope mask that fits inside
    their non-NULL dimensions and summed per (date, bank groups, mask, values).
    Mask and values are held in two digests, as in :func:`envelope_points`.
    """
    expanded = _on_fitting_masks(cells, masks)
    digests = [_digest(name, F.col("_mask")).alias(name) for name in DIGESTS]
    return expanded.select("reporting_date", "bank_groups_of_bank", "cell_total", *digests).groupBy(
        "reporting_date", "bank_groups_of_bank", *DIGESTS
    ).agg(F.sum("cell_total").alias("cell_total"))


def envelope_points(cells: DataFrame, masks: DataFrame) -> DataFrame:
    """The distinct masks and values of :func:`envelope_totals`, with their digests.

    They repeat over dates and banks, so envelopes are compared with them and not with the totals.
    """
    expanded = _on_fitting_masks(cells.select(*DIMENSIONS).distinct(), masks)
    blanked = [F.when(F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0, F.col(d)).alias(d) for i, d in enumerate(DIMENSIONS)]
    points = expanded.select("_mask", *blanked).distinct().withColumns(_value_hashes())
    return points.select("_mask", *DIMENSIONS, *[_digest(name, F.col("_mask")).alias(name) for name in DIGESTS])


def envelope_selections(rows: DataFrame, with_key: DataFrame, *on: str) -> DataFrame:
    """Rows paired with the keyed envelopes whose values they have, whatever the bank (see split_envelopes).

    Each row is expanded once per non-NULL dimension and equi-joined on
    (dimension, value) and on the columns ``on``; a row meets each aggregate
    through exactly one key, so no pair repeats.  The residual then checks every
    other constrained dimension.  The envelope's ``bank_groups`` are kept.
    """
    exploded = rows.select(
        "*", F.posexplode(F.array(*[F.col(d) for d in DIMENSIONS])).alias("_kdim", "_kval")
    ).where(F.col("_kval").isNotNull())
    exploded = exploded.withColumn("_kdim", F.col("_kdim").cast("int"))
    pairs = exploded.join(with_key, [*on, "_kdim", "_kval"])
    return pairs.where(_env_residual("_env_")).select(*rows.columns, "aggregate_name", "bank_groups")


def keyed_envelope_pairs(rows: DataFrame, with_key: DataFrame) -> DataFrame:
    """Rows, with the groups of their bank, paired with the keyed envelopes selecting them."""
    return envelope_selections(rows, with_key).where(bank_selected()).drop("bank_groups")


def total_envelope_pairs(totals: DataFrame, points: DataFrame, with_key: DataFrame) -> DataFrame:
    """Totals paired with the keyed envelopes of their mask that select them."""
    selected = envelope_selections(points, with_key, "_mask").select(*DIGESTS, "aggregate_name", "bank_groups")
    return totals.join(selected, [*DIGESTS]).where(bank_selected()).select(*totals.columns, "aggregate_name")


def open_envelope_pairs(rows: DataFrame, open_env: DataFrame) -> DataFrame:
    """Rows paired with envelopes that constrain no dimension.

    Such an envelope selects every row of its banks, so the pairs are the
    answer itself; callers that only need sums pass rows already totalled
    per date and bank.
    """
    return rows.crossJoin(open_env).where(bank_selected()).select(*rows.columns, "aggregate_name")
