"""Corpus operators against plain counts on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from formulary.llm import decontaminate, licences, passages, quality_model, quality_rules, segmentation, simhash, toxicity, warc
from formulary.llm import training_order as order

SCHEMA = "doc_id long, text string, lang string, row_number string"
RNG = random.Random(3)
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "lm")]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


ODD = [(1, None, "en", "x"), (1, None, "en", "x"), (2, "", None, None), (None, "one", "en", "x"), (3, "Ünï ▁ 漢字 \n  end ", "fr", None), (4, "w" * 50_000, "zz", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_and_verdict(spark, odd, none):
    plain = prose(400)
    shouted = " ".join(w.upper() + "!!" for w in prose(400).split())
    docs = spark.createDataFrame([(i, plain + prose(50), "en", "") for i in range(30)] + [(99, shouted, "en", ""), (100, "a b c a b c\nx\nx", "en", "")], SCHEMA)
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert rows[0].kept and not rows[99].kept and not rows[99].base_failed
    assert (rows[100].n_words, rows[100].n_repeat_words, rows[100].n_dup_lines, rows[100].base_failed) == (8, 6, 1, True)
    assert quality_rules.judge_quality(odd).count() == len(ODD)
    assert quality_rules.keep_good(none).columns == none.columns


def test_languages_without_reference_meet_only_the_base_rules(spark, none):
    russian = " ".join("".join(RNG.choices("абвгдежзиклмнопрст", k=6)) for _ in range(300))
    docs = spark.createDataFrame([(i, prose(400), "en", "") for i in range(30)] + [(50, russian, "ru", ""), (51, russian, "en", ""), (52, "да нет " * 90, "ru", "")], SCHEMA)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert len(kept) == 33 and (kept[50], kept[51], kept[52]) == (True, False, False)
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i, good in kept.items() if good}
    assert quality_rules.judge_quality(none).count() == 0


def test_fingerprints_within_four_bits_are_linked(spark):
    values = [RNG.getrandbits(64) for _ in range(200)]
    for v in values[:60]:
        for bits in (1, 3, 4, 5, 8):
            values.append(v ^ sum(1 << b for b in RNG.sample(range(64), bits)))
    signed = np.unique(np.array(values, dtype=np.uint64)).view(np.int64)
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in signed], "print long")).collect()
    root = {int(v): int(v) for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[top(a)] = top(b)
    near = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None, :]) <= 4
    assert all((int(a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    assert all(top(int(signed[i])) == top(int(signed[j])) for i, j in zip(*np.nonzero(near)))


def test_one_near_copy_stays(spark, odd, none):
    text = prose(300)
    docs = spark.createDataFrame([(5, text, "en", ""), (3, text, "en", ""), (3, text, "en", ""), (8, prose(300), "en", "")], SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 8]
    ids = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert (2, "0" * 16, 1) in ids
    assert simhash.near_duplicates(none).count() == 0


def test_passages_over_fifty_words_are_cut_from_later_documents(spark, odd):
    shared = prose(60)
    docs = spark.createDataFrame([(i, f"{prose(40)} {shared} {prose(40)}", "en", "") for i in range(6)] + [(9, prose(200), "en", "")], SCHEMA)
    found = passages.find_repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(6)) and sum(not r.removed for r in found) == 1
    left = passages.remove_repeated_passages(docs).collect()
    assert sum(shared in r.text for r in left) == 1 and len(left) == 7
    assert sorted(passages.remove_repeated_passages(odd).collect(), key=str) == sorted(odd.collect(), key=str)


def test_benchmark_words_in_documents(spark, odd, none):
    item = prose(14)
    bench = spark.createDataFrame([(7, item), (8, "Rare phrase"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(5)}, {item.upper()}. {prose(5)}", "en", ""), (2, "a rare; PHRASE", "en", ""), (3, prose(50), "en", "")], SCHEMA)
    for options in ({}, {"pass_bytes": 8}):
        rows = {r.doc_id: r for r in decontaminate.contamination(docs, bench, **options).collect()}
        assert (rows[1].n_hit, rows[1].item_ids, rows[1].items_sha256) == (14, ["7"], hashlib.sha256(b"7").hexdigest())
        assert (rows[2].n_hit, rows[2].item_ids, rows[3].contaminated) == (2, ["8"], False)
        assert [r.doc_id for r in decontaminate.drop_contaminated(docs, bench, **options).collect()] == [3]
    assert decontaminate.contamination(odd, bench.limit(0)).count() == len(ODD)
    assert decontaminate.contamination(none, bench).count() == 0


def test_archives_hold_every_page(spark, scratch):
    big = "<p>" + prose(60)
    pages = spark.createDataFrame([(4, "http://a/\r\nb", big), (2, None, big), (2, None, big), (5, "u", "tiny"), (6, "u", "tiny"), (7, "u", None), (None, "u", big)], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, f"{scratch}/a", range_bytes=400, file_bytes=300)
    rows = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(manifest, f"{scratch}/a").collect()), key=str)
    n = len(big)
    assert rows == sorted([(0, "revisit", 2, n), (2, "response", None, n), (2, "revisit", 2, n), (4, "revisit", 2, n), (5, "response", None, 4), (6, "response", None, 4), (7, "response", None, 0)], key=str)
    again = warc.write_archives(pages.repartition(5), f"{scratch}/b", range_bytes=400, file_bytes=300)
    assert sorted(manifest.collect()) == sorted(again.collect())


def test_notices_differ_by_a_word(spark, odd):
    docs = spark.createDataFrame([(1, "Foo bar.\nLicensed under CC BY-NC 4.0.\nMore", "", ""), (2, "Licensed under CC BY 4.0.", "", ""), (3, "The driver lost her licence yesterday.", "", "")], SCHEMA)
    assert {r.doc_id: r.licence for r in licences.scan_licences(docs).collect()} == {1: "CC-BY-NC-4.0", 2: "CC-BY-4.0", 3: None}
    assert licences.scan_licences(odd).count() == 0


def test_qualifiers_tell_licences_of_a_family_apart():
    ranker = licences.NoticeRanker()
    named = "This work is licensed under a Creative Commons {} 4.0 International License."
    assert ranker.best(named.format("Attribution-ShareAlike"))[0] == "CC-BY-SA-4.0"
    assert ranker.best(named.format("Attribution-NoDerivatives"))[0] == "CC-BY-ND-4.0"
    assert licences.NoticeRanker(tuple(n for n in licences.NOTICES if "-SA-" not in n[0])).best(named.format("Attribution-ShareAlike"))[0] is None


def test_every_notice_confirms_itself_on_one_line_and_wrapped(spark):
    docs = []
    for i, (_, _, text) in enumerate(licences.NOTICES):
        for k, width in enumerate((1000, 60, 25)):
            docs.append((3 * i + k, "A tool for maps.\n\n * " + "\n * ".join(textwrap.wrap(text, width)) + "\n\nIt draws them.", "", ""))
    found = [(r.doc_id, r.licence) for r in licences.scan_licences(spark.createDataFrame(docs, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(((3 * i + k, name) for i, (name, _, _) in enumerate(licences.NOTICES) for k in range(3)), key=str)


def test_models_learn_and_score_every_row(spark, odd):
    rows, labels = [], []
    for i in range(240):
        bad = i % 4 == 0
        text = prose(60)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text + (" grumblewort" if i % 3 == 0 else ""), "en", ""))
        labels.append((i, int(not bad), int(not bad and i % 3 == 0)))
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, at in ((quality_model.score_quality, 1), (toxicity.score_toxicity, 2)):
        held = [r for r in score(docs, marks).collect() if r.held_out]
        assert held and sum(r.predicted == labels[r.doc_id][at] for r in held) >= 0.9 * len(held)
        scored = score(odd, marks.limit(0)).collect()
        assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)


def test_slots_are_a_permutation_and_shards_read_back(spark, odd, scratch):
    for n in (1, 2, 5, 1000):
        assert sorted(order.permuted(np.arange(n), n, 9)) == list(range(n))
    sequences = order.packed_sequences(odd, order.tokenizer_file("byte_bpe_50k.tiktoken"), length=16)
    slots = order.write_in_order(sequences, scratch, key=1, per_shard=7).collect()
    read = [s.tobytes() for s in order.read_from(scratch, 0, 16, 7)]
    assert sorted(r.slot for r in slots) == list(range(len(read)))
    assert sorted(read) == sorted(bytes(r.tokens) for r in sequences.collect())
    assert [s.tobytes() for s in order.read_from(scratch, 9, 16, 7)] == read[9:]


def test_segmentations_are_distinct_and_drawn_by_probability(odd):
    model = segmentation.WordLattices(segmentation.Pieces(order.tokenizer_file("piece_bpe_32k.model")))
    every = segmentation.sample_texts(model, ["the at"], np.array([1]), 1000)[0]
    chance = {tuple(p): math.exp(log) for p, log, _ in every}
    assert len(chance) == len(every) and abs(sum(chance.values()) - 1) < 1e-9
    draws = segmentation.sample_texts(model, ["the at"] * 20_000, np.arange(20_000), 2)
    for pieces, p in chance.items():
        assert abs(sum(tuple(d[0][0]) == pieces for d in draws) / 20_000 - p) < 5 * math.sqrt(p / 20_000)
    assert abs(np.mean([sum(math.exp(log - inclusion) for _, log, inclusion in d) for d in draws]) - 1) < 0.02
    assert all(r.restored for r in segmentation.encode_samples(odd, order.tokenizer_file("piece_bpe_32k.model")).collect())


def test_shingle_sets_equal_those_of_each_paragraph_alone():
    texts = ["a b c d e f g a b c d e f g h", "", "é ü x  y\nz q w e r t"]
    places = [[(1, 0, 15), (2, 3, 7)], [], [(3, 1, 6)]]
    kind = pa.list_(pa.struct([("content", pa.int64()), ("first", pa.int32()), ("n", pa.int32())]))
    rows = [[dict(zip(("content", "first", "n"), p)) for p in own] for own in places]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(rows, kind)], names=["text", "places"])
    (found,) = passages._shingle_sets(iter([batch]))
    assert found["content"].to_pylist() == [1, 2, 3]
    for (text, (_, first, n)), got in zip(((t, p) for t, own in zip(texts, places) for p in own), found["shingles"].to_pylist()):
        words = text.split()[first : first + n]
        alone = pa.RecordBatch.from_arrays([pa.array([" ".join(words)]), pa.array([[{"content": 0, "first": 0, "n": n}]], kind)], names=["text", "places"])
        assert got == next(passages._shingle_sets(iter([alone])))["shingles"].to_pylist()[0]
        assert len(got) == len({tuple(words[k : k + 5]) for k in range(n - 4)})


def removed_words(spark, texts):
    """Words cut from each text, by its number."""
    found = passages.find_repeated_passages(spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA).coalesce(1)).collect()
    return {i: sum(r.n_words for r in found if r.doc_id == i and r.removed) for i in range(len(texts))}


def around(passage):
    return f"{prose(40)} {passage} {prose(40)}"


def test_near_repeats_are_found_wherever_a_word_differs(spark):
    texts = []
    for i in range(60):
        words = prose(60).split()
        texts.append(around(" ".join(words)))
        words[i] = "changed"
        texts.append(around(" ".join(words)))
    cut = removed_words(spark, texts)
    assert all(28 <= cut[i] <= 62 for i in range(1, 120, 2)) and not any(cut[i] for i in range(0, 120, 2))
    assert min(cut[i] for i in range(51, 71, 2)) >= 46  # a word in the middle does not split the passage


def test_alike_variants_of_a_common_passage_are_all_linked(spark):
    common = prose(14)
    texts = []
    for _ in range(40):  # all share a few words, but only two at a time are alike
        own = f"{prose(25)} {common} {prose(25)}"
        texts += [around(own), around(own.replace(common, common + " more"))]
    cut = removed_words(spark, texts)
    assert all(cut[i] >= 46 for i in range(1, 80, 2)) and not any(cut[i] for i in range(0, 80, 2))


def test_repeats_of_few_distinct_words_are_found(spark):
    texts = []
    for _ in range(40):
        few = " ".join(RNG.choices(RNG.sample(WORDS, 4), k=50))
        texts += [around(few), around(few)]
    texts += [around("same " * 60), around("same " * 60)]
    cut = removed_words(spark, texts)
    assert all(cut[i] >= 36 for i in range(1, 82, 2)) and not any(cut[i] for i in range(0, 82, 2))
