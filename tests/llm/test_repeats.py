import random

from fairtally.llm.repeated_passages import remove_repeats


def brute_force(rows, window):
    texts = [(key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, words in texts:
        for at in range(len(words) - window + 1):
            passage = tuple(words[at:at + window])
            first[passage] = min(key, first.get(passage, key))
    for key, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < key:
                gone.update(range(at, at + window))
        left = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        yield key, left, len(words), len(gone)


def test_equals_a_plain_version(spark):
    draw = random.Random(3)
    # Made-up texts of few words, with long runs of one word, shared passages and whole copies.
    pieces = [" ".join(draw.choices("abcdefgh", k=draw.randint(3, 30))) for _ in range(30)] + ["z " * 20, "x y " * 15]
    rows = [(i, " ".join(draw.choices(pieces, k=draw.randint(1, 6)))) for i in range(300)]
    rows += [(i + 300, text) for i, text in rows[:40]]
    draw.shuffle(rows)
    for window in (5, 13):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), window=window)
        assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, window))


def test_odd_texts(odd_docs, no_docs):
    rows = sorted(map(tuple, remove_repeats(odd_docs).collect()), key=lambda row: (row[0] is None, row))
    by_id = {row[0]: row for row in rows}
    assert len(rows) == 11
    assert rows[0] == rows[1] and rows[0][3] == 0  # repeated rows are one document
    assert by_id[2][3] == 0  # other letters, other words
    assert by_id[3][1:] == ("with one more end", by_id[1][2] + 4, by_id[1][2])
    assert by_id[4][1:] == by_id[5][1:] == by_id[6][1:] == ("", 0, 0)
    assert by_id[7][2] == 72000 and by_id[8][1] == "three short words"
    assert remove_repeats(no_docs).count() == 0


def test_documents_without_id_come_last(spark):
    text = " ".join(f"word{i}" for i in range(20))
    rows = spark.createDataFrame([(None, text), (7, text), (None, text)], "doc_id long, text string")
    assert sorted((row["id"] or 0, row["n_removed"]) for row in remove_repeats(rows).collect()) == [
        (0, 20), (0, 20), (7, 0)]
