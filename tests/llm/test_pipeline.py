"""All stages of the corpus pipeline in turn, on documents made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline

RNG = random.Random(4)
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "lm", "")]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def test_stages_reject_copies_passages_and_leaks(spark, scratch):
    item, shared, base = prose(15), prose(80), prose(300)
    texts = [prose(300) for _ in range(40)] + [base, base, base + " more"]
    texts += [f"{prose(150)} {shared} {prose(150)}" for _ in range(3)] + [f"{prose(200)} {item} {prose(100)}", "too short", "", None]
    docs = spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    now, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.stored(stage(spark, now, scratch), "stage")
        assert now.schema.simpleString() == docs.schema.simpleString()
        kept.append({r.doc_id: r.text for r in now.collect()})
    assert set(kept[0]) == set(range(47))
    assert set(kept[1]) == set(range(47)) - {41, 42}
    assert set(kept[2]) == set(kept[1]) and sum(shared in t for t in kept[2].values()) == 1
    assert all(kept[2][i] == texts[i] for i in range(41))
    assert set(kept[3]) == set(kept[2]) - {46}
    last = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in last} == set(kept[3]) and len(last) == 2 * len(kept[3]) and all(r.restored for r in last)
