"""Score document quality by positive-unlabelled learning.

Rows marked as good are the only labels the risk uses.  All other text is
unlabelled: a mixture of good and bad, whose share of good rows is the class prior,
estimated from the labelled rows.  The non-negative risk estimator subtracts the
good rows' part from the unlabelled loss and never lets the remainder fall below
zero, so that a flexible model cannot drive it there by overfitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.labelled import Adam, fold, sample, sigmoid
from formulary.llm.quality_rules import KINDS, base_counts, histograms
from formulary.llm.words import NOT_SPACE, Texts, joined_slices, report

#: Rows of each kind, trusted and unlabelled, that the model is fitted on at most.
SAMPLE_ROWS = 20_000
STEPS = 600
THRESHOLD = 0.3


def features(texts: Texts) -> np.ndarray:
    """Measures of form for each whole text: kinds of characters, repetition, word lengths."""
    counts, (kinds, common) = base_counts(texts), histograms(texts)
    words = np.maximum(counts["n_words"], 1)
    starts, ends = texts.spans(NOT_SPACE[texts.data])
    row, h = texts.row_of(starts), texts.hashes(starts, ends)
    twice = np.bincount(row[1:][(h[1:] == h[:-1]) & (row[1:] == row[:-1])], minlength=texts.rows)
    lines = 1 + texts.per_row(texts.data == 10)
    shares = kinds[:, :KINDS] / np.maximum(kinds.sum(axis=1, keepdims=True), 1)
    return np.column_stack([
        shares, np.minimum(shares * 10, 1), counts["n_symbols"] / words, counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
        twice / words, np.minimum(20 * twice / words, 1), counts["word_chars"] / words / 10, 1 - common[:, -1] / np.maximum(common.sum(axis=1), 1),
        np.log1p(counts["n_words"]) / 10, counts["n_words"] == 0,
    ]).astype(np.float64)


def _vectors(docs: DataFrame) -> np.ndarray:
    def judge(texts: Texts) -> dict:
        import pyarrow as pa

        return {"x": pa.array(list(features(texts)), pa.list_(pa.float64()))}

    rows = report(docs, lambda column: joined_slices(column, judge), "x array<double>").select("x").toArrow()["x"]
    return np.stack([v.values.to_numpy() for v in rows]) if len(rows) else np.zeros((0, 0))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the non-negative risk of a logistic model; returns mean, spread and weights (bias last)."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    g, u = (np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (good, unlabelled))
    weights = np.zeros(g.shape[1])
    adam = Adam(weights, rate=0.05)
    for _ in range(STEPS):
        pg, pu = sigmoid(g @ weights), sigmoid(u @ weights)
        rest = -np.log1p(-np.minimum(pu, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(pg, 1 - 1e-12)).mean()
        towards_good = -prior * (1 - pg) @ g / len(g)
        towards_bad = pu @ u / len(u) - prior * pg @ g / len(g)
        step = towards_good + towards_bad if rest >= 0 else -towards_bad
        adam.step(step + 1e-4 * weights)
    return mean, spread, weights


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                  doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """One row per document: ``held_out``, ``score`` of being good, and ``predicted``.

    NULL and empty texts are scored like any other, by their lack of words.  Repeated
    rows get equal scores.  If no good rows are labelled, every score is the prior.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("mark")).where(F.col("mark").isNotNull() & (fold("doc_id", folds) != held_out))
    share = marks.agg(F.avg("mark")).first()[0]
    prior = min(max(0.5 if share is None else float(share), 0.01), 0.99)
    trusted = sample(marks.where("mark = 1").select("doc_id").distinct(), "doc_id", SAMPLE_ROWS)
    good = _vectors(docs.join(trusted, "doc_id", "left_semi"))
    unlabelled = _vectors(sample(docs, "doc_id", SAMPLE_ROWS))
    model = fit(good, unlabelled, prior) if len(good) and len(unlabelled) else None

    def judge(texts: Texts) -> dict[str, np.ndarray]:
        if model is None:
            return {"score": np.full(texts.rows, prior)}
        mean, spread, weights = model
        return {"score": sigmoid((features(texts) - mean) / spread @ weights[:-1] + weights[-1])}

    scored = report(docs, lambda column: joined_slices(column, judge), "score double")
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
