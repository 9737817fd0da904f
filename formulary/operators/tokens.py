"""Split equations into typed tokens and box terms.

The token table is the catalog-side input of term-by-term evaluation: one
row per token, with the product it belongs to, the sign of that product and
the operator that joins it to the previous factor.  All of it is built with
``posexplode`` and window functions over the aggregate name, so it scales
with the catalog and never touches the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formulary.functions import equations as eq
from formulary.operators.profile import latest_lines


def _exploded_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(
        *keep, F.posexplode(eq.tokens(F.col("equation"))).alias("token_index", "token")
    ).withColumn("token_index", F.col("token_index").cast("int"))


def typed_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """Tokens of the given catalog lines with type, bank group and box code."""
    t = _exploded_tokens(lines, *keep)
    ttype = eq.token_type(F.col("token"))
    is_box = ttype == eq.SUBQUERY
    return t.select(
        *keep,
        "token_index",
        "token",
        ttype.alias("token_type"),
        F.when(is_box, eq.term_bank_group(F.col("token"))).alias("bank_group"),
        F.when(is_box, eq.term_box_code(F.col("token"))).alias("box_code"),
    )


def equation_tokens(catalog: DataFrame) -> DataFrame:
    """Numbered, typed tokens of every latest equation."""
    return typed_tokens(latest_lines(catalog), "aggregate_name")


def _members(tokens: DataFrame, *keep: str) -> DataFrame:
    """Signed box terms inside each parenthesised token."""
    groups = tokens.where(F.col("token_type") == eq.PARENTHESIS)
    prev = F.regexp_extract_all(F.col("token"), F.lit(eq.SIGNED_MEMBER_PATTERN), 1)
    terms = F.regexp_extract_all(F.col("token"), F.lit(eq.SIGNED_MEMBER_PATTERN), 2)
    exploded = groups.select(
        *keep, "token_index", F.posexplode(F.arrays_zip(prev.alias("p"), terms.alias("t"))).alias("member_index", "m")
    )
    return exploded.select(
        *keep,
        "token_index",
        F.col("member_index").cast("int").alias("member_index"),
        F.when(F.col("m.p") == "-", F.lit("-")).otherwise(F.lit("+")).alias("sign"),
        eq.term_bank_group(F.col("m.t")).alias("bank_group"),
        eq.term_box_code(F.col("m.t")).alias("box_code"),
    )


def group_members(catalog: DataFrame) -> DataFrame:
    """Signed box terms inside each parenthesised token of latest equations."""
    return _members(equation_tokens(catalog), "aggregate_name")


def factor_tokens(tokens: DataFrame) -> DataFrame:
    """Place every factor token (box term, constant, group) in its product.

    ``product_index`` counts the ``+``/``-`` tokens up to the factor, so a
    leading unary sign simply opens the first product.  ``product_sign`` is
    the last ``+``/``-`` before the factor ('+' when there is none) and
    ``factor_op`` the ``*`` or ``/`` directly before it ('*' for the first
    factor of a product).  Only meaningful for supported shapes.
    """
    w = Window.partitionBy("aggregate_name").orderBy("token_index")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_additive = F.col("token").isin("+", "-")
    prev = F.lag("token").over(w)
    placed = tokens.select(
        "*",
        F.sum(is_additive.cast("int")).over(running).alias("product_index"),
        F.last(F.when(is_additive, F.col("token")), ignorenulls=True).over(running).alias("_last_sign"),
        prev.alias("_prev"),
    )
    return placed.where(F.col("token_type").isin(eq.SUBQUERY, eq.CONSTANT, eq.PARENTHESIS)).select(
        "aggregate_name",
        "token_index",
        "token",
        "token_type",
        F.col("product_index").cast("int").alias("product_index"),
        F.coalesce(F.col("_last_sign"), F.lit("+")).alias("product_sign"),
        F.when(F.col("_prev").isin("*", "/"), F.col("_prev")).otherwise(F.lit("*")).alias("factor_op"),
        F.when(F.col("token_type") == eq.CONSTANT, F.col("token").cast("double")).alias("constant"),
        "bank_group",
        "box_code",
    )


def term_occurrences(factors: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every box term occurrence with its sign inside its factor.

    A box-term factor is one member with sign '+'; a group factor yields
    one row per member with the member's own sign.  ``term_sign`` combines
    the member sign with the sign of its product.
    """
    boxes = factors.where(F.col("token_type") == eq.SUBQUERY).select(
        "aggregate_name", "token_index", F.lit(0).alias("member_index"), F.lit("+").alias("member_sign"),
        "bank_group", "box_code",
    )
    members = _members(tokens, "aggregate_name").select(
        "aggregate_name", "token_index", "member_index", F.col("sign").alias("member_sign"),
        "bank_group", "box_code",
    )
    placed = factors.select("aggregate_name", "token_index", "product_index", "product_sign")
    occ = boxes.unionByName(members).join(placed, ["aggregate_name", "token_index"])
    term_sign = F.when(F.col("member_sign") == F.col("product_sign"), F.lit("+")).otherwise(F.lit("-"))
    return occ.withColumn("term_sign", term_sign)


def constant_equation_documents(catalog: DataFrame) -> DataFrame:
    """Catalog lines holding a decimal constant, with a JSON parts document.

    The document is ``{"parts": [...], "execution_order": [0..n-1]}``; each
    part carries its text and type, box terms their bank and box, groups the
    codes of their boxes.
    """
    lines = catalog.where(F.col("equation").rlike(eq.DECIMAL_CONSTANT_PATTERN))
    no_nulls = {"ignoreNullFields": "false"}

    def part_json(t):
        ttype = eq.token_type(t)
        return (
            F.when(
                ttype == eq.SUBQUERY,
                F.to_json(
                    F.struct(
                        t.alias("part"), ttype.alias("type"),
                        eq.term_bank_group(t).alias("bank"), eq.term_box_code(t).alias("box"),
                    ),
                    no_nulls,
                ),
            )
            .when(
                ttype == eq.PARENTHESIS,
                F.to_json(
                    F.struct(
                        t.alias("part"), ttype.alias("type"),
                        F.regexp_extract_all(t, F.lit(r"\[BX\.([^\]]+)\]"), 1).alias("boxes"),
                    ),
                    no_nulls,
                ),
            )
            .otherwise(F.to_json(F.struct(t.alias("part"), ttype.alias("type")), no_nulls))
        )

    toks = eq.tokens(F.col("equation"))
    parts = F.array_join(F.transform(toks, part_json), ",")
    order = F.to_json(F.transform(toks, lambda t, i: i))
    document = F.concat(F.lit('{"parts":['), parts, F.lit('],"execution_order":'), order, F.lit("}"))
    return lines.select(
        "seq", "aggregate_name", "description", "equation", "functions_used", "frequency",
        document.alias("parsed_document"),
    )
