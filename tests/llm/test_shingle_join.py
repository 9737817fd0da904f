"""The shingle join against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import random

import pytest

from formulary.llm import shingle_join as sj

SCHEMA = "doc_id long, text string, set_id string, n string"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_components(rows, percent):
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                root[top(i)] = top(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[top(i)] = min(least.get(top(i), r[0]), r[0])
    return sorted(((r[0], len(sets[i]), least.get(top(i))) for i, r in enumerate(rows)), key=str)


def made_up_texts():
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "ein", "or", "ü", "ist")]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    passage = prose(60)
    texts = []
    for _ in range(40):
        base = prose(rng.randint(3, 160))
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + prose(rng.randint(0, 40))) for _ in range(40)]
    texts += ["", None, " \n", "one", "One", "one two", "one two three four", "a " * 40_000, "a " * 39_999, texts[0], texts[0].upper().replace("Ü", "ü")]
    rng.shuffle(texts)
    return [(3 * i % 401, t, "x", None) for i, t in enumerate(texts)] + [(None, "no id here at all", "x", "x")]


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sj, "BLOCK_SHINGLES", block)  # small blocks cut groups up
    rows = made_up_texts()
    got = sj.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_components(rows, 85)


def test_empty_table_has_no_rows(spark):
    assert sj.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
