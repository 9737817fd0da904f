"""Score toxicity with subword embeddings averaged into a linear softmax.

A text is the bag of the character n-grams of its words.  Each n-gram has a small
vector; the mean of a text's vectors goes into a linear softmax over two classes, and
both are trained together.  A misspelt or inflected insult shares most n-grams with
the forms seen in training, so it is caught as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.labelled import Adam, fold, sample, sigmoid
from formulary.llm.words import Texts, byte_set, joined_slices, mix, report, text_slices

NGRAMS = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 4
#: Labelled rows that the model is trained on at most, toxic and other.
TOXIC_ROWS = 2_000
OTHER_ROWS = 6_000
EPOCHS = 8
BATCH = 64
#: Insults are a few words in a hundred, so means are small; they are scaled by this.
SCALE = 30.0
THRESHOLD = 0.3

_IN_WORD = byte_set(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram of the lower-cased texts; word edges count as a character."""
    data = np.where(_IN_WORD[texts.data], texts.data, 32).astype(np.uint64)
    row = np.repeat(np.arange(texts.rows, dtype=np.int32), np.diff(texts.offsets))
    rows, buckets = [], []
    for n in NGRAMS:
        size = len(data) - n + 1
        if size <= 0:
            continue
        inside = row[:size] == row[n - 1 :]
        value = data[:size].copy()
        for k in range(1, n):
            value |= data[k : size + k] << np.uint64(8 * k)
            if k < n - 1:
                inside &= data[k : size + k] != 32
        inside = np.flatnonzero(inside)
        buckets.append((mix(value[inside] + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        rows.append(row[inside])
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(rows), np.concatenate(buckets)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets and their shares."""
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column(1), lower=True):
            row, bucket = ngram_buckets(texts)
            key, count = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
            own = key >> BUCKET_BITS
            share = (count / np.maximum(np.bincount(own, count, texts.rows), 1)[own]).astype(np.float32)
            cut = np.searchsorted(own, np.arange(1, texts.rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(np.split((key & ((1 << BUCKET_BITS) - 1)).astype(np.int32), cut), pa.list_(pa.int32())),
                 pa.array(np.split(share, cut), pa.list_(pa.float32()))],
                names=["mark", "buckets", "shares"],
            )


def train(marks: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Train vectors and softmax together; returns the score that each bucket adds, and the bias."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    # Classes are sampled evenly; weights restore how often each occurs.
    weight = np.where(marks == 1, prior / max(marks.mean(), 1e-9), (1 - prior) / max(1 - marks.mean(), 1e-9))
    adam, squares = Adam(softmax, bias, rate=0.02), np.full(1 << BUCKET_BITS, 1e-8, dtype=np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(marks))
        for at in range(0, len(order), BATCH):
            pick = order[at : at + BATCH]
            index, share = np.concatenate([buckets[i] for i in pick]), np.concatenate([shares[i] for i in pick])
            own = np.repeat(np.arange(len(pick)), [len(buckets[i]) for i in pick])
            mean = SCALE * np.column_stack([np.bincount(own, share * vectors[index, d], len(pick)) for d in range(DIMENSIONS)])
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(pick)), marks[pick]] -= 1
            error = chance * weight[pick, None] / len(pick)
            back = (SCALE * error @ softmax.T).astype(np.float32)
            touched, slot = np.unique(index, return_inverse=True)
            change = np.column_stack([np.bincount(slot, share * back[own, d]) for d in range(DIMENSIONS)]).astype(np.float32)
            squares[touched] += (change**2).mean(axis=1)
            vectors[touched] -= 0.1 * change / np.sqrt(squares[touched])[:, None]
            adam.step((mean.T @ error).astype(np.float32), error.sum(axis=0).astype(np.float32))
    return SCALE * (vectors @ (softmax[:, 1] - softmax[:, 0])), float(bias[1] - bias[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """One row per document: ``held_out``, ``score`` of being toxic, and ``predicted``.

    Texts without words, NULL ones too, get the score of an average text.  Repeated
    rows get equal scores.  If only one class is labelled, every score is its share.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("mark")).where(F.col("mark").isNotNull() & (fold("doc_id", folds) != held_out))
    share = marks.agg(F.avg("mark")).first()[0] or 0.0
    chosen = sample(marks.where("mark = 1"), "doc_id", TOXIC_ROWS).union(sample(marks.where("mark = 0"), "doc_id", OTHER_ROWS)).groupBy("doc_id").agg(F.max("mark").alias("mark"))
    bags = docs.join(chosen, "doc_id").select("mark", "text").mapInArrow(_bags, "mark int, buckets array<int>, shares array<float>").toArrow()
    table, bias = np.zeros(1 << BUCKET_BITS), float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    known = bags["mark"].to_numpy()
    if len(np.unique(known)) == 2:
        buckets, shares = ([v.values.to_numpy() for v in bags[name]] for name in ("buckets", "shares"))
        table, bias = train(known, buckets, shares, share)

    def judge(texts: Texts) -> dict[str, np.ndarray]:
        row, bucket = ngram_buckets(texts)
        n = np.maximum(np.bincount(row, minlength=texts.rows), 1)
        return {"score": sigmoid(np.bincount(row, table[bucket], texts.rows) / n + bias)}

    scored = report(docs, lambda column: joined_slices(column, judge, lower=True), "score double")
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
