"""Corpus operators against short plain versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from formulary.llm import decontaminate, quality_rules, simhash

RNG = random.Random(11)
WORDS = ["a", "Bee", "c#", "Éa", "d*", "e1", "漢字", "f|g", "Z", "h.", "<i>", "of"]
SPACES = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\n\n", " ", " "]
SCHEMA = "doc_id long, text string, lang string"


def text(n: int, words: list[str] = WORDS) -> str:
    return "".join(RNG.choice(words) + RNG.choice(SPACES) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    made = [text(RNG.choice((0, 1, 3, 4, 10, 60, 200))) for _ in range(150)]
    base = [f"w{RNG.randrange(500)}" for _ in range(400)]
    for _ in range(40):  # near copies, a few words apart
        copy = list(base)
        for _ in range(RNG.randrange(4)):
            copy[RNG.randrange(400)] = "other"
        made.append(" ".join(copy))
    made += [None, "", " \n ", "same\nsame\nsame ", "x" * 70_000, text(30_000), made[5], made[5]]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in texts.items()], SCHEMA).repartition(5)


def lower(t: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t)


def words_of(t: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def test_quality_counts(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in texts.items():
        words, lines = words_of(t), (t or "").split("\n")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen: dict = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        repeats, earlier = 0, set()
        for line in lines:
            repeats += bool(words_of(line)) and line in earlier
            earlier.add(line)
        symbols = len(re.findall(r"[#*$%&|<>]", t or ""))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), symbols, repeats, len(covered)), i
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_fingerprints_and_components(docs, texts):
    prints = {}
    for i, t in texts.items():
        words = words_of(lower(t or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {}
    for i in sorted(prints):  # the first id of a component spreads to all that it reaches
        todo = [] if i in component else [i]
        while todo:
            at = todo.pop()
            component[at] = i
            todo += [j for j in prints if j not in component and j not in todo and (prints[at] ^ prints[j]).bit_count() <= 4]
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert rows == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    assert len(set(component.values())) < len(texts) - 20


def test_benchmark_words(spark, docs, texts):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))

    near = texts[160].split()
    items = [(1, " ".join(near[20:34])), (2, " ".join(near[300:309])), (3, "of, E1!"), (4, None), (5, "..."), (6, "not there"), (7, texts[3]), (10, "of e1")]
    items += [(20 + k, text(12, WORDS[:3])) for k in range(10)]
    windows: dict[tuple, set] = {}
    for i, t in items:
        own = split(t)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(i))
    rows = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(rows) == len(texts)
    sizes = {len(w) for w in windows}
    for i, t in texts.items():
        own, hit, found = split(t), set(), set()
        for k in range(len(own)):
            for n in sizes:
                ids = windows.get(tuple(own[k : k + n])) if k + n <= len(own) else None
                if ids:
                    hit.update(range(k, k + n))
                    found |= ids
        r = rows[i]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(found), digest, bool(hit)), i
