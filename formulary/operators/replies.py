"""Line up the SQL statements of language-model replies with the aggregates asked for.

A request names some aggregates and asks for one statement each.  Replies leave statements
out, cut them off, or surround them with chat and headings, so counting statements alone
would shift all that follow.  Each statement is compared with each aggregate of its own
request: by the name in the heading above it, and by how many of its values (box codes of a
lookup, dimension values of a predicate) are those that a definition of the aggregate calls for.
The statements then take the aggregates, in order, that fit best altogether.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formulary.operators.profile import profile_equations
from formulary.operators.resolve import envelopes_of, resolve_status_boxes
from formulary.schema import DIMENSIONS

STATEMENT_START = r"(?im)(?:^|(?<=;))(?=[ \t]*select\s+(?:\*|[\w., ]*\bfrom\b))"
STATEMENT_END = r";(?=\s|$)|```|\n[ \t\r]*\n"
# A heading with the aggregate's name outweighs all values; a statement that fits nowhere still takes a free place.
NAMED_SCORE = 1000.0
PLACE_SCORE = 0.001


def _best_in_order(scores: np.ndarray) -> list[int]:
    """For each column the row it takes, or -1; rows rise from column to column and the scores add up to the most."""
    rows, columns = scores.shape
    best = np.zeros((rows + 1, columns + 1))
    for i in range(rows):
        for j in range(columns):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + scores[i, j])
    taken, i, j = [-1] * columns, rows, columns
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            taken[j] = i
    return taken


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _aligned(scores: pd.Series) -> pd.Series:
    return pd.Series([_best_in_order(np.array(s.tolist(), dtype=float).reshape(len(s), len(s[0]) if len(s) else 0)) for s in scores])


def _value_of(dimension: str):
    return lambda v: F.concat(F.lit(f"{dimension}="), v)


def expected_values(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """What statements should hold: ``step``, ``aggregate_name`` and ``wanted``, a list of values for each definition."""
    lines = profile_equations(catalog).select(F.col("aggregate_name").alias("name"), F.array_sort(F.array_distinct("box_codes")).alias("box_codes")).distinct()
    lines = lines.where("name IS NOT NULL").withColumn("aggregate_name", F.sha2(F.to_json(F.struct("name", "box_codes")), 256))
    envelopes = envelopes_of(resolve_status_boxes(lines.select("aggregate_name", "box_codes"), mapping))
    listed = F.flatten(F.array(*[F.coalesce(F.transform(d, _value_of(d)), F.array().cast("array<string>")) for d in DIMENSIONS]))
    predicates = lines.join(envelopes.select("aggregate_name", listed.alias("values")), "aggregate_name").select(F.lit("predicate").alias("step"), "name", "values")
    both = lines.select(F.lit("lookup").alias("step"), "name", F.col("box_codes").alias("values")).union(predicates)
    return both.groupBy("step", F.col("name").alias("aggregate_name")).agg(F.collect_set("values").alias("wanted"))


def _statements() -> Column:
    """The statements of ``reply`` in order: the heading above each, its text and the values it holds."""
    parts = F.transform(F.split("reply", STATEMENT_START), lambda p: F.split(p, STATEMENT_END, 2))
    after = F.transform(parts, lambda p, i: F.when(i == 0, F.array_join(p, "\n")).otherwise(F.coalesce(F.get(p, 1), F.lit(""))))
    # Without a statement at its very start, a reply begins with a part that holds none.
    texts = F.transform(parts, lambda p, i: F.struct(F.when(i > 0, F.get(after, i - 1)).otherwise("").alias("heading"), F.trim(F.get(p, 0), F.lit(" \t\r\n")).alias("text")))
    found = F.filter(texts, lambda s: s["text"].rlike(r"(?i)^select\s"))

    def values(text: Column) -> Column:
        codes = F.regexp_extract_all(text, F.lit(r"'([^']*)'"), 1)
        pairs = F.regexp_extract_all(text, F.lit(r"\w+\s*=\s*'[^']*'"), 0)
        pairs = F.transform(pairs, lambda p: F.concat(F.lower(F.regexp_extract(p, r"^\w+", 0)), F.lit("="), F.regexp_extract(p, r"'([^']*)'", 1)))
        return F.array_distinct(F.when(F.col("step") == "lookup", codes).otherwise(pairs))

    return F.transform(found, lambda s: F.struct(s["heading"].alias("heading"), s["text"].alias("text"), values(s["text"]).alias("values")))


def _is_whole(text: Column) -> Column:
    """Whether quotes and parentheses are closed and the last clause has an end."""
    outside = F.regexp_replace(text, r"'[^']*'", "'")
    opened, closed = (F.length(F.regexp_replace(outside, pattern, "")) for pattern in (r"[^(]", r"[^)]"))
    quotes = F.length(F.regexp_replace(text, "[^']", ""))
    return text.rlike(r"(?is)\bwhere\b.*(?:[)']|\btrue)$") & (opened == closed) & (quotes % 2 == 0)


def _fit(asked: Column, statement: Column) -> Column:
    """The largest share of values that a definition of the aggregate and the statement have in common."""
    shares = F.transform(asked["wanted"], lambda w: F.size(F.array_intersect(w, statement["values"])) / F.greatest(F.size(F.array_union(w, statement["values"])), F.lit(1)))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def reply_statements(replies: DataFrame, catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per aggregate asked for, and per statement that belongs to none of them.

    ``item`` counts the aggregates of a request from 1.  ``status`` is the first that applies: ``not_asked``
    (a statement beyond those asked for; no item or name), ``no_reply``, ``left_out``, ``cut_off``, ``other_values``
    (no definition of the aggregate has just these boxes or dimension values) or ``ok``.
    """
    asked = replies.select("reply_id", "step", F.posexplode("aggregate_names").alias("at", "aggregate_name"))
    asked = asked.join(expected_values(catalog, mapping), ["step", "aggregate_name"], "left")
    asked = asked.groupBy("reply_id").agg(F.array_sort(F.collect_list(F.struct("at", "aggregate_name", "wanted"))).alias("asked"))
    read = replies.select("reply_id", "step", F.col("reply").isNull().alias("silent"), F.coalesce(_statements(), F.array()).alias("statements")).join(asked, "reply_id", "left")
    read = read.withColumn("asked", F.coalesce("asked", F.array().cast(asked.schema["asked"].dataType)))

    def named(a: Column, s: Column) -> Column:
        words = F.split(s["heading"], r"[\s*#`:]+")
        return F.coalesce(F.array_contains(words, F.trim(a["aggregate_name"])), F.lit(False))

    def score(a: Column, s: Column) -> Column:
        elsewhere = F.exists("asked", lambda other: named(other, s))
        return F.when(named(a, s), NAMED_SCORE).when(elsewhere, 0.0).otherwise(PLACE_SCORE) + F.when(elsewhere & ~named(a, s), 0.0).otherwise(_fit(a, s))

    scores = F.transform("asked", lambda a: F.transform("statements", lambda s: score(a, s)))
    read = read.withColumn("scores", scores).checkpoint().withColumn("taken", _aligned("scores"))
    items = F.transform("asked", lambda a, i: F.struct((i + 1).alias("item"), a.alias("a"), F.get("statements", F.array_position("taken", i).cast("int") - 1).alias("s")))
    extra = F.transform(F.filter(F.arrays_zip("statements", "taken"), lambda z: F.coalesce(z["taken"], F.lit(-1)) < 0), lambda z: z["statements"]["text"])
    found = read.select("reply_id", "step", "silent", F.explode(items).alias("i")).select("*", "i.*")
    status = (
        F.when(F.col("silent"), "no_reply").when(F.col("s").isNull(), "left_out").when(~_is_whole(F.col("s.text")), "cut_off")
        .when(F.exists("a.wanted", lambda w: F.array_sort(w) == F.array_sort("s.values")), "ok").otherwise("other_values")
    )
    found = found.select("reply_id", "step", "item", F.col("a.aggregate_name").alias("aggregate_name"), F.col("s.text").alias("statement"), status.alias("status"))
    none = read.select("reply_id", "step", F.lit(None).cast("int").alias("item"), F.lit(None).cast("string").alias("aggregate_name"), F.explode(extra).alias("statement"), F.lit("not_asked").alias("status"))
    return found.union(none)
