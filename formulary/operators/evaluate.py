"""Evaluate catalog aggregates over the facts.

Two families of values are computed, both for the whole catalog at once:

* term by term: every box term reads its box value (the sum over distinct
  facts the box selects, limited to the term's bank group), and the formula
  is folded left to right with ``*``/``/`` before ``+``/``-``;
* the envelope sum: the value of the summation SQL, one sum over the facts
  whose dimensions fall in the aggregate's per-dimension value lists.

Facts are first removed of copies and summed into cells by date, bank and
dimensions.  Cells are matched to boxes and envelopes with broadcast
equi-joins (see :mod:`formulary.operators.matching`), then everything above
the cells scales with the catalog and the calendar, not with the facts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formulary.functions import equations as eq
from formulary.functions.arithmetic import fold_formula
from formulary.operators import facts as fx
from formulary.operators.matching import (
    DIGESTS,
    bank_group_lists,
    bank_selected,
    box_keys,
    combination_points,
    combination_totals,
    envelope_combinations,
    envelope_masks,
    envelope_points,
    envelope_totals,
    is_listed,
    keyed_envelope_pairs,
    open_envelope_pairs,
    select_boxes,
    split_envelopes,
    total_envelope_pairs,
)
from formulary.operators.profile import is_add_subtract, is_summation
from formulary.operators.resolve import catalog_status, envelopes_of, resolve_status_boxes
from formulary.operators.tokens import factor_tokens, term_occurrences, typed_tokens
from formulary.schema import RESULT_AMOUNT
from formulary.session import shared_dir

SIGNED_STATUSES = ("ok", "partial")


def _signed(sign_col: str, value: F.Column) -> F.Column:
    return F.when(F.col(sign_col) == "-", -value).otherwise(value)


def term_sums(box_cells: DataFrame, *keys: str, **totals: str) -> DataFrame:
    """Sums of (cell, box) pairs per (box, bank group, date) and further keys.

    A cell counts for every group of its bank and for the NULL group, which means all
    banks.  ``totals`` names the result columns and the columns that they sum.
    """
    groups = F.concat(
        F.array(F.lit(None).cast("string")),
        F.coalesce(F.col("bank_groups_of_bank"), F.array().cast("array<string>")),
    )
    return (
        box_cells.select("box_code", "reporting_date", *keys, *totals.values(), F.explode(groups).alias("bank_group"))
        .groupBy("box_code", "bank_group", "reporting_date", *keys)
        .agg(*[F.sum(column).cast(RESULT_AMOUNT).alias(name) for name, column in totals.items()])
    )


@dataclass
class CatalogEvaluation:
    """Shared frames of one evaluation run.

    ``dates`` restricts the facts to a list of reporting dates (pushed into
    the scan); ``None`` evaluates every date present in the facts.
    """

    catalog: DataFrame
    mapping: DataFrame
    members: DataFrame
    positions: DataFrame
    dates: list[dt.date] | None = None
    stored_cells: DataFrame | None = None

    # -- catalog side -------------------------------------------------------
    #
    # Catalog-side frames are small (catalog x boxes) but their plans are
    # deep; each is written once to the shared checkpoint folder, which cuts
    # the lineage, keeps later plans small and makes size checks cheap.

    def _materialise(self, df: DataFrame) -> DataFrame:
        shared_dir(df.sparkSession)
        df.persist()
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()

    CATALOG_FRAMES = ("status", "ok_tokens", "factors", "occurrences", "box_keys", "bank_groups",
                      "envelope_aggregates", "envelopes", "envelope_split", "shared_envelopes", "combinations", "long_envelopes")

    def for_dates(self, dates: list[dt.date] | None, positions: DataFrame | None = None) -> "CatalogEvaluation":
        """The same catalog evaluated on other dates (or facts), reusing the
        materialised catalog-side frames."""
        other = CatalogEvaluation(self.catalog, self.mapping, self.members,
                                  self.positions if positions is None else positions, dates,
                                  self.stored_cells if positions is None else None)
        for name in self.CATALOG_FRAMES:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    def with_term_values(self, values: DataFrame, dates: DataFrame) -> "CatalogEvaluation":
        """The same catalog evaluated on given box values (as in :attr:`term_values`) and dates."""
        other = self.for_dates(self.dates)
        other.__dict__.update(term_values=values, date_list=dates)
        return other

    @cached_property
    def status(self) -> DataFrame:
        """Latest definitions with profile and status."""
        return self._materialise(catalog_status(self.catalog, self.mapping))

    @cached_property
    def ok_tokens(self) -> DataFrame:
        ok = self.status.where(F.col("status") == "ok").select(
            "aggregate_name", F.col("original_equation").alias("equation")
        )
        return typed_tokens(ok, "aggregate_name")

    @cached_property
    def factors(self) -> DataFrame:
        """Factors of ok aggregates, which every evaluated batch of dates folds again."""
        return self._materialise(factor_tokens(self.ok_tokens))

    @cached_property
    def occurrences(self) -> DataFrame:
        """Box term occurrences of ok aggregates with their combined sign."""
        return self._materialise(term_occurrences(self.factors, self.ok_tokens))

    @cached_property
    def box_keys(self) -> DataFrame:
        """Join keys of the mapping rows of boxes the catalog uses."""
        used = self.status.select(F.explode("box_codes").alias("box_code")).distinct()
        mapping = self.mapping.join(F.broadcast(used), "box_code", "left_semi")
        return self._materialise(box_keys(mapping))

    @cached_property
    def bank_groups(self) -> DataFrame:
        return bank_group_lists(self.members)

    # -- fact side ----------------------------------------------------------

    @cached_property
    def scoped_positions(self) -> DataFrame:
        if self.dates is None:
            return self.positions.where(F.col("reporting_date").isNotNull())
        return fx.positions_on_dates(self.positions, self.dates)

    @cached_property
    def facts(self) -> DataFrame:
        return fx.facts(self.scoped_positions)

    @cached_property
    def cells(self) -> DataFrame:
        """Cells of the distinct facts, with the groups of their bank."""
        cells = self.stored_cells
        if cells is None:
            cells = fx.cells_of(self.facts)
        elif self.dates is not None:
            cells = fx.positions_on_dates(cells, self.dates)
        return cells.join(self.bank_groups, "bank", "left")

    def store_cells(self, path: str) -> DataFrame:
        """Write the cells of all evaluated dates once, a folder for each date.

        Every later step, here and in evaluations made by :meth:`for_dates`, reads
        its dates from there instead of reading and shuffling the facts again.
        """
        cells = fx.cells_of(self.facts)
        cells.hint("rebalance", "reporting_date").write.partitionBy("reporting_date").parquet(path)
        self.stored_cells = cells.sparkSession.read.schema(cells.schema).parquet(path)
        return self.stored_cells

    @cached_property
    def date_list(self) -> DataFrame:
        """The evaluated dates: the given ones, or every date with facts."""
        spark = self.catalog.sparkSession
        if self.dates is None:
            return self.cells.select("reporting_date").distinct()
        return spark.createDataFrame([(d,) for d in self.dates], "reporting_date date")

    @cached_property
    def box_cells(self) -> DataFrame:
        """(cell, box) pairs for boxes that the catalog uses."""
        return select_boxes(self.cells, keys=self.box_keys)

    @cached_property
    def term_values(self) -> DataFrame:
        """Box value per (box, bank group, date); a NULL group means all banks."""
        return term_sums(self.box_cells, box_value="cell_total")

    @cached_property
    def box_bank_values(self) -> DataFrame:
        """Box value per (box, date, bank) with the bank's groups."""
        return self.box_cells.groupBy("box_code", "reporting_date", "bank", "bank_groups_of_bank").agg(
            F.sum("cell_total").cast(RESULT_AMOUNT).alias("box_value"),
            F.sum("fact_count").alias("fact_count"),
        )

    # -- term by term -------------------------------------------------------

    @cached_property
    def occurrence_values(self) -> DataFrame:
        """Every term occurrence on every date with its box value (0 if none)."""
        occ = self.occurrences.crossJoin(self.date_list)
        v = self.term_values.select(
            F.col("box_code").alias("_v_box"), F.col("bank_group").alias("_v_group"),
            F.col("reporting_date").alias("_v_date"), "box_value",
        )
        cond = (
            (occ["box_code"] == v["_v_box"])
            & occ["bank_group"].eqNullSafe(v["_v_group"])
            & (occ["reporting_date"] == v["_v_date"])
        )
        return occ.join(v, cond, "left").select(
            *occ.columns, F.coalesce(F.col("box_value"), F.lit(0).cast(RESULT_AMOUNT)).alias("box_value")
        )

    @cached_property
    def signed_sums(self) -> DataFrame:
        """Sum of signed box values per ok aggregate and date (decimal)."""
        return self.occurrence_values.groupBy("aggregate_name", "reporting_date").agg(
            F.sum(_signed("term_sign", F.col("box_value"))).cast(RESULT_AMOUNT).alias("signed_result")
        )

    @cached_property
    def term_series(self) -> DataFrame:
        """For every box and bank group that a formula names, its value on each evaluated date (0 if none)."""
        v = self.term_values.select(F.col("box_code").alias("_v_box"), F.col("bank_group").alias("_v_group"),
                                    F.col("reporting_date").alias("_v_date"), "box_value")
        named = self.occurrences.select("box_code", "bank_group").distinct().crossJoin(self.date_list)
        same = (F.col("box_code") == F.col("_v_box")) & F.col("bank_group").eqNullSafe(F.col("_v_group")) & (F.col("reporting_date") == F.col("_v_date"))
        value = F.coalesce(F.col("box_value").cast("double"), F.lit(0.0)).alias("value")
        return named.join(v, same, "left").groupBy("box_code", "bank_group").agg(F.collect_list(F.struct("reporting_date", value)).alias("_series"))

    @cached_property
    def term_results(self) -> DataFrame:
        """The formula of each ok aggregate folded left to right, per date.

        Terms are joined to the values of all dates at once and dealt by aggregate, so
        that the rows for each date are made and folded without another shuffle.
        """
        place = ["aggregate_name", "product_index", "product_sign", "token_index", "factor_op"]
        v = self.term_series.withColumnsRenamed({"box_code": "_v_box", "bank_group": "_v_group"})
        members = self.occurrences.select("aggregate_name", "token_index", "member_sign", "box_code", "bank_group")
        members = members.join(v, (F.col("box_code") == F.col("_v_box")) & F.col("bank_group").eqNullSafe(F.col("_v_group")))
        boxes = self.factors.select(*place).join(
            members.select("aggregate_name", "token_index", "member_sign", "_series"), ["aggregate_name", "token_index"])
        constants = self.factors.where(F.col("token_type") == eq.CONSTANT).crossJoin(self.date_list).groupBy(*place, "constant").agg(
            F.collect_list(F.struct("reporting_date", F.col("constant").alias("value"))).alias("_series"))
        terms = boxes.select(*place, "member_sign", "_series").unionByName(constants.select(*place, F.lit("+").alias("member_sign"), "_series"))
        rows = terms.repartition("aggregate_name").select(*place, "member_sign", F.inline("_series"))
        f = rows.groupBy(*place, "reporting_date").agg(F.sum(_signed("member_sign", F.col("value"))).alias("value"))
        products = f.groupBy("aggregate_name", "reporting_date", "product_index", "product_sign").agg(
            F.sort_array(F.collect_list(F.struct("token_index", "factor_op", "value"))).alias("_factors")
        )
        products = products.withColumn(
            "product_value",
            F.aggregate(
                "_factors",
                F.lit(1.0).cast("double"),
                lambda acc, x: F.when(x["factor_op"] == "/", F.try_divide(acc, x["value"])).otherwise(acc * x["value"]),
            ),
        )
        totals = products.groupBy("aggregate_name", "reporting_date").agg(
            F.sort_array(F.collect_list(F.struct("product_index", "product_sign", "product_value"))).alias("_p")
        )
        return totals.select(
            "aggregate_name",
            "reporting_date",
            F.aggregate(
                "_p",
                F.lit(0.0).cast("double"),
                lambda acc, p: acc + F.when(p["product_sign"] == "-", -p["product_value"]).otherwise(p["product_value"]),
            ).alias("term_result"),
        )

    # -- envelope sums ------------------------------------------------------

    @cached_property
    def envelope_aggregates(self) -> DataFrame:
        return self.status.where(is_summation() & F.col("status").isin(*SIGNED_STATUSES))

    @cached_property
    def envelopes(self) -> DataFrame:
        resolved = resolve_status_boxes(self.envelope_aggregates, self.mapping)
        return self._materialise(envelopes_of(resolved).join(
            self.envelope_aggregates.select("aggregate_name", "bank_groups"), "aggregate_name"
        ))

    def _split(self, envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Envelopes with their mask, split into keyed rows and open ones."""
        with_key, open_env = split_envelopes(envelopes, self.mapping)
        masks = envelope_masks(envelopes).select("aggregate_name", "_mask")
        return (self._materialise(with_key.join(masks, "aggregate_name")),
                self._materialise(open_env.join(masks, "aggregate_name")))

    @cached_property
    def envelope_split(self) -> tuple[DataFrame, DataFrame]:
        return self._split(self.envelopes)

    @cached_property
    def shared_envelopes(self) -> DataFrame:
        """Distinct envelopes, each under one of its aggregates' names, with all of these names."""
        return self._materialise(self.envelopes.groupBy("bank_groups", *fx.DIMENSIONS).agg(
            F.min("aggregate_name").alias("envelope"), F.collect_list("aggregate_name").alias("aggregate_names")
        ).withColumn("listed", is_listed()))

    @cached_property
    def combinations(self) -> tuple[DataFrame, DataFrame]:
        """The numbered combinations of values that listed envelopes select, and each envelope's numbers."""
        listed = self._materialise(envelope_combinations(self.shared_envelopes.where("listed").drop("aggregate_names", "listed")))
        points = self._materialise(combination_points(listed))
        return points, self._materialise(listed.join(points, ["_mask", *DIGESTS]).select("envelope", "bank_groups", "_point"))

    @cached_property
    def long_envelopes(self) -> DataFrame | None:
        """Keyed rows of the envelopes that have too many combinations to be listed, if there are any."""
        envelopes = self.shared_envelopes.where("NOT listed").withColumnRenamed("envelope", "aggregate_name")
        return None if envelopes.isEmpty() else self._split(envelopes)[0]

    @cached_property
    def envelope_sums(self) -> DataFrame:
        """Envelope sum per summation aggregate and date (only where facts match).

        Cells are first totalled on the combinations of values that envelopes list (see
        :func:`combination_totals`), and envelopes add up the totals of theirs.  For
        envelopes with too many combinations, cells are totalled on each mask (see
        :func:`envelope_totals`), and the envelopes are matched to the distinct values there.
        Aggregates with equal envelopes share one sum.
        """
        cols = ["envelope", "reporting_date", "cell_total"]
        points, numbers = self.combinations
        asked = numbers.select("_point", "bank_groups").distinct()
        # Banks are added up before envelopes are looked at, as many envelopes ask for the same banks.
        totals = combination_totals(self.cells, points).join(asked, "_point").where(bank_selected()).groupBy(
            "_point", "bank_groups", "reporting_date").agg(F.sum("cell_total").alias("cell_total"))
        pairs = totals.join(numbers, ["_point", "bank_groups"]).select(*cols)
        if self.long_envelopes is not None:
            masks = self.long_envelopes.select("_mask")
            totals, found = envelope_totals(self.cells, masks), envelope_points(self.cells, masks)
            more = total_envelope_pairs(totals, found, self.long_envelopes).withColumnRenamed("aggregate_name", "envelope")
            pairs = pairs.unionByName(more.select(*cols))
        sums = pairs.groupBy("envelope", "reporting_date").agg(F.sum("cell_total").cast(RESULT_AMOUNT).alias("envelope_result"))
        names = self.shared_envelopes.select("envelope", F.explode("aggregate_names").alias("aggregate_name"))
        return sums.join(names, "envelope").select("aggregate_name", "reporting_date", "envelope_result")

    # -- assembled results --------------------------------------------------

    def catalog_values(self) -> DataFrame:
        """Status, term result and envelope result of every aggregate and date."""
        grid = self.status.select("aggregate_name", "status", is_summation().alias("_summation")).crossJoin(
            self.date_list
        )
        out = grid.join(self.term_results, ["aggregate_name", "reporting_date"], "left").join(
            self.envelope_sums, ["aggregate_name", "reporting_date"], "left"
        )
        return out.select(
            "aggregate_name",
            "reporting_date",
            "status",
            F.when(F.col("status") == "ok", F.col("term_result")).alias("term_result"),
            F.when(F.col("_summation") & F.col("status").isin(*SIGNED_STATUSES), F.col("envelope_result"))
            .cast(RESULT_AMOUNT)
            .alias("envelope_result"),
        )

    def _single_date_rows(self, rows: DataFrame) -> DataFrame:
        return rows.crossJoin(self.date_list)

    def sum_aggregates(self, with_groups: bool) -> DataFrame:
        """Envelope sums of summation aggregates with or without bank groups."""
        named = F.size("bank_groups") > 0
        rows = self.status.where(is_summation() & (named if with_groups else ~named)).select(
            "aggregate_name", "status"
        )
        out = self._single_date_rows(rows).join(self.envelope_sums, ["aggregate_name", "reporting_date"], "left")
        return out.select(
            "aggregate_name",
            "reporting_date",
            F.when(F.col("status").isin(*SIGNED_STATUSES), F.col("envelope_result"))
            .cast(RESULT_AMOUNT)
            .alias("aggregate_result"),
            "status",
        )

    def signed_term_aggregates(self) -> DataFrame:
        """Signed sums of box terms for aggregates using only + and -."""
        rows = self.status.where(is_add_subtract()).select("aggregate_name", "status")
        out = self._single_date_rows(rows).join(self.signed_sums, ["aggregate_name", "reporting_date"], "left")
        return out.select(
            "aggregate_name",
            "reporting_date",
            F.when(F.col("status") == "ok", F.coalesce("signed_result", F.lit(0).cast(RESULT_AMOUNT)))
            .cast(RESULT_AMOUNT)
            .alias("aggregate_result"),
            "status",
        )

    def arithmetic_aggregates(self) -> DataFrame:
        """The folded formula of every latest aggregate (NULL unless ok)."""
        rows = self.status.select("aggregate_name", "status")
        out = self._single_date_rows(rows).join(self.term_results, ["aggregate_name", "reporting_date"], "left")
        return out.select(
            "aggregate_name",
            "reporting_date",
            F.when(F.col("status") == "ok", F.col("term_result")).alias("aggregate_result"),
            "status",
        )

    def _nested_formulas(self) -> tuple[DataFrame, DataFrame]:
        """Formulas with nested or mixed groups, and their symbols.

        Covers the latest definitions that are unsupported only for their
        groups: every box mapped, no flow tag, and the text a well-built
        formula of numbers, box terms, ``+ - * /``, signs and parentheses of
        any depth.
        """
        rows = self.status.where(
            (F.col("status") == "unsupported")
            & eq.is_nested_formula(F.col("original_equation"))
            & (F.size("missing_boxes") == 0)
            & ~eq.has_flow_tag(F.col("aggfunction"))
        ).select("aggregate_name", F.col("original_equation").alias("equation"))
        symbols = rows.select(
            "aggregate_name", F.posexplode(eq.nested_tokens(F.col("equation"))).alias("token_index", "token")
        )
        is_box = F.col("token").startswith("[")
        symbols = symbols.select(
            "aggregate_name",
            "token_index",
            F.when(is_box | F.col("token").rlike("^[0-9]"), F.lit("v")).otherwise(F.col("token")).alias("symbol"),
            F.when(~is_box & F.col("token").rlike("^[0-9]"), F.col("token").cast("double")).alias("constant"),
            F.when(is_box, eq.term_bank_group(F.col("token"))).alias("bank_group"),
            F.when(is_box, eq.term_box_code(F.col("token"))).alias("box_code"),
        )
        return rows, symbols

    def _folded_formulas(self, symbols: DataFrame, grid: DataFrame, values: DataFrame) -> DataFrame:
        """The value of each formula for each row of ``grid``, whose columns ``values`` has as well."""
        keys = grid.columns
        v = values.select(F.col("box_code").alias("_v_box"), F.col("bank_group").alias("_v_group"),
                          *[F.col(k).alias("_v_" + k) for k in keys], "box_value")
        symbols = symbols.crossJoin(grid)
        cond = (symbols["box_code"] == v["_v_box"]) & symbols["bank_group"].eqNullSafe(v["_v_group"])
        for k in keys:
            cond = cond & (symbols[k] == v["_v_" + k])
        valued = symbols.join(v, cond, "left").select(
            "aggregate_name", *keys, "token_index", "symbol",
            F.when(F.col("box_code").isNotNull(), F.coalesce(F.col("box_value").cast("double"), F.lit(0.0)))
            .otherwise(F.col("constant")).alias("value"),
        )
        return valued.groupBy("aggregate_name", *keys).agg(
            F.array_sort(F.collect_list(F.struct("token_index", "symbol", "value"))).alias("_s")
        ).select(
            "aggregate_name",
            *keys,
            fold_formula(F.transform("_s", lambda x: F.struct(x["symbol"].alias("symbol"), x["value"].alias("value"))))
            .cast("double").alias("aggregate_result"),
        )

    def nested_group_values(self) -> DataFrame:
        """Values of formulas whose groups nest or hold constants and products.

        Each formula's symbols are joined to the box values of every evaluated date
        and folded innermost group first (see :func:`fold_formula`).  ``depth`` is the
        deepest nesting.
        """
        rows, symbols = self._nested_formulas()
        folded = self._folded_formulas(symbols, self.date_list, self.term_values)
        out = self._single_date_rows(rows).join(folded, ["aggregate_name", "reporting_date"], "left")
        return out.select("aggregate_name", "reporting_date", "aggregate_result", eq.nesting_depth(F.col("equation")).alias("depth"))

    def nested_group_values_by_bank_group(self) -> DataFrame:
        """As :meth:`nested_group_values`, for the banks of every bank group.

        A term that names a group of its own counts the banks that are in both.
        """
        _, symbols = self._nested_formulas()
        pairs = self.members.select(F.col("bank_group").alias("member_group"), "bank").distinct()
        values = term_sums(self.box_bank_values.join(pairs, "bank"), "member_group", box_value="box_value")
        grid = self.date_list.crossJoin(pairs.select("member_group").distinct())
        return self._folded_formulas(symbols, grid, values).select(
            "aggregate_name", F.col("member_group").alias("bank_group"), "reporting_date", "aggregate_result"
        )

    def term_contributions(self) -> DataFrame:
        """Each box term of ok add/subtract aggregates with its signed value."""
        aggs = self.status.where((F.col("status") == "ok") & is_add_subtract()).select("aggregate_name")
        occ = self.occurrence_values.join(aggs, "aggregate_name", "left_semi")
        w = Window.partitionBy("aggregate_name", "reporting_date").orderBy("token_index", "member_index")
        return occ.select(
            "aggregate_name",
            (F.row_number().over(w) - 1).cast("int").alias("term_index"),
            "bank_group",
            "box_code",
            F.col("term_sign").alias("sign"),
            F.col("box_value").cast(RESULT_AMOUNT).alias("box_value"),
            _signed("term_sign", F.col("box_value")).cast(RESULT_AMOUNT).alias("contribution"),
        )

    def envelope_term_gap(self) -> DataFrame:
        """Envelope sum against the true signed sum for plain summations."""
        rows = self.status.where(
            is_summation() & (F.size("bank_groups") == 0) & (F.col("status") == "ok")
        ).select("aggregate_name")
        out = (
            self._single_date_rows(rows)
            .join(self.envelope_sums, ["aggregate_name", "reporting_date"], "left")
            .join(self.signed_sums, ["aggregate_name", "reporting_date"], "left")
        )
        env = F.col("envelope_result").cast(RESULT_AMOUNT)
        term = F.coalesce("signed_result", F.lit(0).cast(RESULT_AMOUNT)).cast(RESULT_AMOUNT)
        return out.select(
            "aggregate_name",
            "reporting_date",
            env.alias("envelope_result"),
            term.alias("term_result"),
            (F.coalesce(env, F.lit(0).cast(RESULT_AMOUNT)) - term).cast(RESULT_AMOUNT).alias("gap"),
        )

    # -- fact-level pairs ---------------------------------------------------

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Distinct facts with their bank's groups (for fact-level pairings)."""
        return self.facts.join(self.bank_groups, "bank", "left")

    def envelope_fact_pairs(self) -> DataFrame:
        """(aggregate, position_id) for facts each summation envelope selects."""
        with_key, open_env = self.envelope_split
        rows = self.fact_rows
        cols = ["aggregate_name", "position_id", "position"]
        return keyed_envelope_pairs(rows, with_key.drop("_mask")).select(*cols).unionByName(
            open_envelope_pairs(rows, open_env.drop("_mask")).select(*cols)
        )

    def envelope_excess_cells(self) -> DataFrame:
        """Facts an envelope selects although none of the aggregate's boxes does."""
        aggs = self.status.where(
            is_summation() & (F.size("bank_groups") == 0) & (F.col("status") == "ok")
        ).select("aggregate_name")
        env_pairs = self.envelope_fact_pairs().join(aggs, "aggregate_name", "left_semi")
        box_pairs = select_boxes(self.facts.select("position_id", *fx.DIMENSIONS), keys=self.box_keys).select(
            "box_code", "position_id"
        )
        agg_boxes = self.status.join(aggs, "aggregate_name", "left_semi").select(
            "aggregate_name", F.explode(F.array_distinct("box_codes")).alias("box_code")
        )
        covered = box_pairs.join(agg_boxes, "box_code").select("aggregate_name", "position_id")
        return env_pairs.join(covered, ["aggregate_name", "position_id"], "left_anti").select(
            "aggregate_name", "position_id", "position"
        )

    # -- per bank -----------------------------------------------------------

    @cached_property
    def _ok_add_subtract(self) -> DataFrame:
        return self.status.where((F.col("status") == "ok") & is_add_subtract()).select("aggregate_name")

    def aggregate_values_by_bank(self) -> DataFrame:
        """Signed value of each ok add/subtract aggregate per reporting bank."""
        occ = self.occurrences.join(self._ok_add_subtract, "aggregate_name", "left_semi")
        v = self.box_bank_values.where(F.col("bank").isNotNull())
        j = occ.join(v, "box_code").where(
            F.col("bank_group").isNull()
            | F.coalesce(F.array_contains("bank_groups_of_bank", F.col("bank_group")), F.lit(False))
        )
        value = F.coalesce(F.col("box_value"), F.lit(0).cast(RESULT_AMOUNT))
        return j.groupBy("aggregate_name", "bank", "reporting_date").agg(
            F.sum(_signed("term_sign", value)).cast(RESULT_AMOUNT).alias("aggregate_result")
        )

    def aggregate_values_by_bank_group(self) -> DataFrame:
        """Signed value of each ok add/subtract aggregate for every bank group."""
        occ = self.occurrences.join(self._ok_add_subtract, "aggregate_name", "left_semi")
        pairs = self.members.select("bank_group", "bank").distinct()
        v = self.box_bank_values.join(pairs.withColumnRenamed("bank_group", "member_group"), "bank")
        j = occ.join(v, "box_code").where(
            F.col("bank_group").isNull()
            | F.coalesce(F.array_contains("bank_groups_of_bank", F.col("bank_group")), F.lit(False))
        )
        value = F.coalesce(F.col("box_value"), F.lit(0).cast(RESULT_AMOUNT))
        sums = j.groupBy("aggregate_name", F.col("member_group").alias("bank_group"), "reporting_date").agg(
            F.sum(_signed("term_sign", value)).alias("_r")
        )
        grid = (
            self._ok_add_subtract.crossJoin(pairs.select("bank_group").distinct())
            .crossJoin(self.date_list)
        )
        return grid.join(sums, ["aggregate_name", "bank_group", "reporting_date"], "left").select(
            "aggregate_name", "bank_group", "reporting_date",
            F.coalesce("_r", F.lit(0)).cast(RESULT_AMOUNT).alias("aggregate_result"),
        )

    def approx_distinct_banks(self, relative_sd: float = 0.01) -> DataFrame:
        """Estimated banks contributing facts to each ok/partial aggregate."""
        aggs = self.status.where(F.col("status").isin(*SIGNED_STATUSES))
        tokens = typed_tokens(
            aggs.select("aggregate_name", F.col("original_equation").alias("equation")), "aggregate_name"
        )
        occ = term_occurrences(factor_tokens(tokens), tokens).select("aggregate_name", "bank_group", "box_code")
        v = self.box_bank_values.where(F.col("bank").isNotNull() & (F.col("fact_count") > 0))
        j = occ.join(v, "box_code").where(
            F.col("bank_group").isNull()
            | F.coalesce(F.array_contains("bank_groups_of_bank", F.col("bank_group")), F.lit(False))
        )
        est = j.groupBy("aggregate_name", "reporting_date").agg(
            F.approx_count_distinct("bank", relative_sd).alias("_n")
        )
        rows = self._single_date_rows(aggs.select("aggregate_name"))
        return rows.join(est, ["aggregate_name", "reporting_date"], "left").select(
            "aggregate_name", "reporting_date", F.coalesce("_n", F.lit(0)).cast("double").alias("approx_banks")
        )
