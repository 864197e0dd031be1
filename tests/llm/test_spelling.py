from collections import Counter

import pytest
from fairtally.llm import spelling_variants as spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts, ratio=5):
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, counts[word], len(near[word]), counts.get(forms.get(word))


# Made-up words: chains of forms, ties, letters beyond A-Z, a very long word.
COUNTS = {"receive": 500, "recieve": 90, "receve": 90, "recive": 12, "reciv": 2, "receives": 500, "naïve": 40,
          "naive": 8, "naïvè": 1, "z" * 3000: 20, "z" * 2999: 2, "a": 10, "b": 1, "ab": 60, "alone": 3}


@pytest.mark.parametrize("at_once", [1 << 24, 4])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
    words = spark.createDataFrame(list(COUNTS.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(words).collect()), key=str) == sorted(brute_force(COUNTS), key=str)


def test_words_of_texts(odd_docs, no_docs):
    found = {row["word"]: row["n"] for row in spelling.word_counts(odd_docs).collect()}
    expected = Counter()
    for row in odd_docs.collect():
        small = "".join(c.lower() if c.isascii() else c for c in row["text"] or "")
        expected.update("".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in small).split())
    assert found == expected
    assert spelling.spelling_variants(odd_docs).count() > 0
    assert spelling.spelling_variants(no_docs).count() == 0
