"""Collocations against plain counts of all phrases, on sentences made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from formulary.llm import collocations as co

SCHEMA = "text string, lang string, phrase string"


def brute_collocations(rows, min_count, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        found = []
        for p, a in frequent.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÉTÉ", "the", "THE"]
    fixed = ["new york city hall", "as well as", "in spite of", "point, break", "tab\tword here"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "  ", ". ", "\n"]) for p in parts), rng.choice(["en", "de", None, "und"]), "x"))
    rows += [(None, "en", None), ("", "fr", None), ("one", "it", None), ("again and again " * 5_000, "en", None)]
    # A phrase whose words become frequent only in the last texts.
    return rows + [("late arrival of words", "en", None)] * 40


@pytest.mark.parametrize("most", [2_000, 7])
def test_collocations_equal_plain_counts(spark, most):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = co.collocations(docs, min_count=20, most=most)
    assert sorted(tuple(r) for r in got.collect()) == brute_collocations(rows, 20, most)


def test_crowded_entries_leave_counts_exact(spark, monkeypatch):
    monkeypatch.setattr(co, "SLOTS", 16)
    rows = made_up_texts()
    got = co.collocations(spark.createDataFrame(rows, SCHEMA), min_count=20)
    assert sorted(tuple(r) for r in got.collect()) == brute_collocations(rows, 20, 2_000)


def test_empty_table_has_no_phrases(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
