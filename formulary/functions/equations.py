"""Column expressions that read the equation notation.

Notation: a box is ``[BX.<code>]``, optionally preceded by a bank group
``[B.<group>]`` and followed by a measure suffix of letters (``KYLEVEL``,
``BTFLOW``).  Constants are ``digits.digits``; operators are ``+ - * /``;
parentheses group; a word directly before ``(`` is a function.  Everything
here is a built-in Spark expression, so profiling runs inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bracketed reference: '[' then one or more characters other than ']' then ']'.
BRACKET_PATTERN = r"\[([^\]]+)\]"
# One box term: optional bank group, the box, an optional measure suffix.
BOX_TERM_PATTERN = r"(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*"
# Tokens of an equation, tried in this order at each position: a box term, a
# parenthesised group without nested parentheses, a number, a word, or any
# other single non-space character.
TOKEN_PATTERN = BOX_TERM_PATTERN + r"|\([^()]*\)|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|\S"
# A decimal constant standing on its own (the constant-equation route).
DECIMAL_CONSTANT_PATTERN = r"\b[0-9]+\.[0-9]+\b"
OPERATOR_PATTERN = r"[-+*/]"
FUNCTION_PATTERN = r"([A-Za-z0-9_]+)\("
# A box term together with the nearest non-space character before it.
SIGNED_MEMBER_PATTERN = r"(?:(\S)\s*)?(" + BOX_TERM_PATTERN + r")"

SINGLE_BOX_CLASS = "single box code Aggregate"
MIXED_CLASS = "see execution order"
# Class of an equation with exactly one distinct operator.
OPERATOR_CLASSES = {
    "+": "summation",
    "*": "multiplication",
    "/": "division",
    "-": "subtraction",
}

SUBQUERY = "Subquery"
PARENTHESIS = "ParenthesisExpression"
CONSTANT = "Constant"
OPERATOR = "Operator"
OTHER = "Other"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def bracket_references(equation: Column) -> Column:
    """Contents of every ``[...]`` in text order, repeats kept."""
    return F.regexp_extract_all(equation, F.lit(BRACKET_PATTERN), 1)


def box_codes(equation: Column) -> Column:
    """Box codes in text order with repeats; empty for a NULL equation."""
    refs = bracket_references(equation)
    codes = F.transform(F.filter(refs, lambda r: r.startswith("BX.")), lambda r: r.substr(F.lit(4), F.length(r)))
    return F.coalesce(codes, _empty_strings())


def bank_groups(equation: Column) -> Column:
    """Distinct bank groups named in the equation, sorted."""
    refs = bracket_references(equation)
    groups = F.transform(F.filter(refs, lambda r: r.startswith("B.")), lambda r: r.substr(F.lit(3), F.length(r)))
    return F.coalesce(F.array_sort(F.array_distinct(groups)), _empty_strings())


def operators(equation: Column) -> Column:
    """Distinct ``+ - * /`` characters anywhere in the text, sorted."""
    ops = F.array_sort(F.array_distinct(F.regexp_extract_all(equation, F.lit(OPERATOR_PATTERN), 0)))
    return F.coalesce(ops, _empty_strings())


def function_tags(equation: Column) -> Column:
    """Words directly before ``(`` plus the flow tags, sorted and distinct.

    ``flow`` is added when the text contains ``flow`` (case-sensitive) and
    ``BTFLOW`` when it contains ``BTFLOW`` or ``BNFLOW``.
    """
    words = F.regexp_extract_all(equation, F.lit(FUNCTION_PATTERN), 1)
    flow = F.when(equation.contains("flow"), F.array(F.lit("flow"))).otherwise(_empty_strings())
    bt = F.when(equation.contains("BTFLOW") | equation.contains("BNFLOW"), F.array(F.lit("BTFLOW"))).otherwise(
        _empty_strings()
    )
    tags = F.array_sort(F.array_distinct(F.concat(words, flow, bt)))
    return F.coalesce(tags, _empty_strings())


def equation_class(ops: Column) -> Column:
    """Class of an equation from its distinct operators."""
    expr = F.when(F.size(ops) >= 2, F.lit(MIXED_CLASS))
    for op, name in OPERATOR_CLASSES.items():
        expr = expr.when(F.array_contains(ops, op), F.lit(name))
    return expr.otherwise(F.lit(SINGLE_BOX_CLASS))


def has_flow_tag(tags: Column) -> Column:
    return F.array_contains(tags, "flow") | F.array_contains(tags, "BTFLOW")


def tokens(equation: Column) -> Column:
    """Successive token matches of the equation, white space dropped."""
    return F.regexp_extract_all(equation, F.lit(TOKEN_PATTERN), 0)


def token_type(token: Column) -> Column:
    """Label a token: Subquery, ParenthesisExpression, Constant, Operator or Other."""
    return (
        F.when(token.rlike("^" + BOX_TERM_PATTERN + "$"), F.lit(SUBQUERY))
        .when(token.startswith("(") & token.endswith(")") & (F.length(token) > 1), F.lit(PARENTHESIS))
        .when(token.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.lit(CONSTANT))
        .when(token.isin("+", "-", "*", "/"), F.lit(OPERATOR))
        .otherwise(F.lit(OTHER))
    )


def term_bank_group(term: Column) -> Column:
    """Bank group of a box term, NULL when the term names none."""
    return F.nullif(F.regexp_extract(term, r"^\[B\.([^\]]+)\]", 1), F.lit(""))


def term_box_code(term: Column) -> Column:
    """Box code of a box term."""
    return F.nullif(F.regexp_extract(term, r"\[BX\.([^\]]+)\]", 1), F.lit(""))


# A parenthesised group that is a signed sum of box terms: '(' then an
# optional sign, then box terms joined by + or -, then ')'.
SIGNED_SUM_GROUP_PATTERN = (
    r"^\(\s*[-+]?\s*" + BOX_TERM_PATTERN + r"(?:\s*[-+]\s*" + BOX_TERM_PATTERN + r")*\s*\)$"
)
# Shape of a supported equation over one letter per token: B box term,
# C constant, P group, the four operators.  An optional leading sign, then
# products of factors joined by + or -.
SUPPORTED_SHAPE_PATTERN = r"^[-+]?[BCP](?:[*/][BCP])*(?:[-+][BCP](?:[*/][BCP])*)*$"


def token_letter(token: Column, ttype: Column) -> Column:
    """One letter per token for the shape test; X marks an unusable token."""
    return (
        F.when(ttype == SUBQUERY, F.lit("B"))
        .when(ttype == CONSTANT, F.lit("C"))
        .when((ttype == PARENTHESIS) & token.rlike(SIGNED_SUM_GROUP_PATTERN), F.lit("P"))
        .when(ttype == OPERATOR, token)
        .otherwise(F.lit("X"))
    )


def equation_shape(equation: Column) -> Column:
    """The token letters of an equation joined into one string."""
    return F.array_join(
        F.transform(tokens(equation), lambda t: token_letter(t, token_type(t))), ""
    )


def is_supported_shape(equation: Column) -> Column:
    """True when the tokens form a signed sum of products of constants, box
    terms and unnested parenthesised signed sums of box terms."""
    return F.coalesce(equation_shape(equation).rlike(SUPPORTED_SHAPE_PATTERN), F.lit(False))


def sql_quote(value: Column) -> Column:
    """A SQL string literal: the value in single quotes, inner quotes doubled."""
    return F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))


# -- nested formulas -----------------------------------------------------------
#
# Equations whose groups nest or hold constants and products are read one
# symbol at a time: a box term, a number, an operator or a single parenthesis.
NESTED_TOKEN_PATTERN = BOX_TERM_PATTERN + r"|[0-9]+(?:\.[0-9]+)?|[-+*/()]"
# Shape over one letter per symbol (V value, s sign, o * or /, L '(', R ')'):
# an operand is any run of opening parentheses, each optionally signed, then a
# signed value; operands are joined by operators after any closing ones.
NESTED_SHAPE_PATTERN = r"^s?(?:Ls?)*V(?:R*[so]s?(?:Ls?)*V)*R*$"


def _without_space(equation: Column) -> Column:
    """The equation without white space, but for that inside brackets: names may hold spaces."""
    return F.regexp_replace(equation, r"\s+(?![^\[\]]*\])", "")


def nested_tokens(equation: Column) -> Column:
    """Symbols of an equation with white space around them removed."""
    return F.regexp_extract_all(_without_space(equation), F.lit(NESTED_TOKEN_PATTERN), 0)


def _nested_letter(token: Column) -> Column:
    return (
        F.when(token.isin("+", "-"), F.lit("s"))
        .when(token.isin("*", "/"), F.lit("o"))
        .when(token == "(", F.lit("L"))
        .when(token == ")", F.lit("R"))
        .otherwise(F.lit("V"))
    )


def nesting_depth(equation: Column) -> Column:
    """Deepest parenthesis nesting of the equation (0 without parentheses)."""
    depths = F.aggregate(
        nested_tokens(equation),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
        lambda acc, t: F.struct(
            (acc["d"] + F.when(t == "(", 1).when(t == ")", -1).otherwise(0)).alias("d"),
            F.greatest(acc["m"], acc["d"] + F.when(t == "(", 1).otherwise(0)).alias("m"),
        ),
    )
    return depths["m"].cast("int")


def _balanced(tokens: Column) -> Column:
    """Parentheses close in order: the running depth never drops below 0 and ends at 0."""
    state = F.aggregate(
        tokens,
        F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok")),
        lambda acc, t: F.struct(
            (acc["d"] + F.when(t == "(", 1).when(t == ")", -1).otherwise(0)).alias("d"),
            (acc["ok"] & ((acc["d"] + F.when(t == ")", -1).otherwise(0)) >= 0)).alias("ok"),
        ),
    )
    return state["ok"] & (state["d"] == 0)


def is_nested_formula(equation: Column) -> Column:
    """True when the equation has a group in parentheses and, white space removed,
    is made only of numbers, box terms, ``+ - * /``, signs leading an operand and
    balanced parentheses of any depth."""
    stripped = _without_space(equation)
    toks = nested_tokens(equation)
    covers = F.array_join(toks, "") == stripped
    shape = F.array_join(F.transform(toks, _nested_letter), "").rlike(NESTED_SHAPE_PATTERN)
    return F.coalesce(F.array_contains(toks, "(") & covers & shape & _balanced(toks), F.lit(False))
