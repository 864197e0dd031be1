"""Quality, duplicates and contamination against brute-force versions."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairtally.llm import decontamination, licenses, near_duplicates, quality_classifier, quality_rules
from fairtally.llm import texts as helpers
from fairtally.llm.components import connected_components
from fairtally.llm.ranking import kth_largest


def _documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


def test_quality_measures(spark, small, odd_docs):
    docs = _documents(spark, small).select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    found = Counter(tuple(r) for r in quality_rules.quality_measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    expected = Counter()
    for i, text in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 len(lines) - len(set(lines)), len(hit)] += 1
    assert found == expected


def test_rules_keep_columns_and_clean_documents(spark, odd_docs, no_docs):
    clean = " ".join(f"the story{i} of a town{i}" for i in range(20))
    docs = odd_docs.unionByName(spark.createDataFrame([(50, clean, "x"), (51, clean.replace(" ", " ### "), "x")],
                                                      odd_docs.schema))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {50}
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def test_near_duplicates_equal_all_pairs(spark, small, odd_docs):
    docs = _documents(spark, small).select((F.col("doc_id") + 100).alias("doc_id"), "text").unionByName(
        odd_docs.select("doc_id", "text").where("doc_id is not null"))
    sets = {}
    for i, text in docs.collect():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.id: (r.component_id, r.n_shingles) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (root(i), len(sets[i])) for i in ids}


@pytest.mark.parametrize("block", [2_000_000, 40_000])
def test_many_near_copies_equal_all_pairs(spark, monkeypatch, block):
    # Made-up copies of one text, each with words left out or replaced: similarities from 0.4 to 0.9.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    draw = np.random.default_rng(5)
    texts = []
    for _ in range(2000):
        words = [f"w{i}" for i in range(120)]
        for place in draw.integers(0, 120, draw.integers(1, 7)):
            words[place] = "" if draw.random() < 0.5 else f"other{draw.integers(50)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = near_duplicates.shingle_sets(texts)
    sizes = np.array([len(x) for x in sets])
    held = np.zeros((len(sets), len(values := np.unique(np.concatenate(sets)))), np.float32)
    held[np.repeat(np.arange(len(sets)), sizes), np.searchsorted(values, np.concatenate(sets))] = 1
    common = held @ held.T
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    root = np.arange(len(sets))
    while (root != (lower := np.where(linked, root, len(sets)).min(axis=1))).any():
        root = lower
    assert 10 < len(set(root)) < 1990
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(root))


def test_shingle_sets_equal_sets_of_words(monkeypatch):
    texts = [None, "", " \n", "a", "A", "a b", "b a", "a b c d e", "A b  c\nd e", " a b c d e f ",
             "a b c d e a b c d e a", "\x00", "\x00\x00", "é É", "a\xa0b", "x" * 200_000 + " y z"]

    def plain(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    sets = near_duplicates.shingle_sets(texts)
    assert [len(x) for x in sets] == [len(plain(text)) for text in texts]
    for a, x in zip(texts, sets, strict=True):
        assert [bool(np.array_equal(x, y)) for y in sets] == [plain(a) == plain(b) for b in texts]
    monkeypatch.setattr(helpers, "BYTES_AT_ONCE", 7)
    assert all(map(np.array_equal, sets, near_duplicates.shingle_sets(texts)))


def test_similar_texts_with_a_low_estimate_are_linked(spark):
    # At a similarity of 0.75, these two agree in 55 percent of their registers.
    words = [f"w35262x{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(words[:18])), (2, " ".join(words[:16] + words[18:]))],
                                 "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {1}


def test_near_duplicates_of_odd_tables(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept for r in rows if r.id is None)
    assert near_duplicates.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_every_group_stays(spark):
    a, b, c = (" ".join(f"{word}{i}" for i in range(40)) for word in "abc")
    docs = spark.createDataFrame(
        [(1, a, 0), (1, a, 0), (1, a + " end", 0), (2, a, 0), (None, a, 0), (None, b, 1), (None, b, 1),
         (None, b + " end", 1), (3, c, 2), (None, c, 2), (4, "", 3), (4, "", 3), (5, "", 4), (6, None, 5)],
        "doc_id long, text string, k int")
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.k for r in left) == [0, 1, 2, 3, 4, 5]
    assert {r.k: r.doc_id for r in left} == {0: 1, 1: None, 2: 3, 3: 4, 4: 5, 5: 6}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


@pytest.mark.parametrize("at_once", [1_000_000, 50])
def test_contamination_equals_a_scan(spark, small, odd_docs, at_once):
    docs = _documents(spark, small).select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    items = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").unionByName(
        spark.createDataFrame([(900, "Short  WORDS"), (901, None), (902, "--"), (None, "naïve ½")],
                              "item_id long, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, text in items.collect():
        words = split(text)
        for k in range(max(0, len(words) - 12) or min(1, len(words))):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(i)
    expected = Counter()
    for i, text in docs.collect():
        words, hit, named = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    named |= found - {None}
        expected[i, len(words), len(hit), ",".join(sorted(map(str, named)))] += 1
    hits = decontamination.benchmark_hits(docs, items, broadcast_windows=at_once)
    found = Counter()
    for r in hits.collect():
        found[r.id, r.n_words, r.n_hit, ",".join(r["items"])] += r.copies
    assert found == expected


def test_spans_are_cut_out(spark):
    passage = " ".join(f"test{i}" for i in range(14))
    docs = spark.createDataFrame([(1, f"(Before, {passage}! After.", 5), (2, None, 6)], "doc_id long, text string, k int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cut = decontamination.decontaminate(docs, items, "spans")
    assert {tuple(r) for r in cut.collect()} == {(1, "(Before, After.", 5), (2, None, 6)}
    assert [r.doc_id for r in decontamination.decontaminate(docs, items).collect()] == [2]


def test_licence_notices(spark, odd_docs):
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."),
        (2, "released UNDER the mit license"), (2, "released UNDER the mit license"),
        (3, "The licence of a driver.")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_notices, r.licenses) for r in licenses.license_notices(docs).collect())
    assert found == [(1, 2, ["Apache-2.0", "MIT"]), (2, 1, ["MIT"]), (2, 1, ["MIT"]), (3, 0, [])]
    assert licenses.license_notices(odd_docs).where("n_notices = 0").count() == odd_docs.count()


def test_licences_inside_longer_texts(spark):
    full = dict(licenses.FULL_TEXTS)
    story = " ".join(f"part {i} of a story" for i in range(300))
    docs = spark.createDataFrame([
        (1, "It is small. Released under the MIT License. It has no tests."),
        (2, f"{story} Licensed under the\nApache License,\n  Version 2.0. {story}"),
        (3, full["MIT"]), (4, f"{story}\n{full['GPL-3.0']}\n{story}"), (5, full["Apache-2.0"]),
        (6, story), (7, "Released under the MIT License. " * 2)], "doc_id long, text string")
    found = {r.doc_id: (r.n_notices, r.licenses) for r in licenses.license_notices(docs).collect()}
    assert found == {1: (1, ["MIT"]), 2: (1, ["Apache-2.0"]), 3: (1, ["MIT"]), 4: (1, ["GPL-3.0"]),
                     5: (1, ["Apache-2.0"]), 6: (0, []), 7: (2, ["MIT"])}


def test_resampling_prefers_good_documents(spark, small, odd_docs, no_docs):
    docs, labels = _documents(spark, small), spark.read.parquet(f"{small}/labels.parquet")
    good = labels.where("quality = 1").select("doc_id")
    rows = quality_classifier.resample(docs, good).join(labels, F.col("id") == F.col("doc_id"))
    share = {r.quality: r.share for r in rows.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.9 and share[0] < 0.5
    assert quality_classifier.resample(docs, good, size=20).where("kept").count() >= 20
    assert quality_classifier.keep_target_like(odd_docs, good.limit(0)).count() == odd_docs.count()
    assert quality_classifier.keep_target_like(no_docs, good).count() == 0


def test_kth_largest(spark):
    rows = spark.range(1000).select((F.col("id") % 500 / 7.0).alias("x"))
    values = sorted((r.x for r in rows.collect()), reverse=True)
    assert [kth_largest(rows, "x", k) for k in (1, 2, 777, 1000)] == [values[k - 1] for k in (1, 2, 777, 1000)]
    assert kth_largest(rows, "x", 1001) is None
