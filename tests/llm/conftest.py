import os

import pytest

# Made-up rows: nulls in every column, empty, blank and very long texts,
# repeated rows, a null id, and a column whose name clashes with a result.
LONG = " ".join(f"word{i} of the long text is number {i}" for i in range(9000))
STORY = " ".join(f"the story has a part {i} and it was good" for i in range(12))
ROWS = [
    (1, STORY, "x"), (1, STORY, "x"), (2, STORY.upper(), None), (3, STORY + " with one more end", "x"),
    (4, None, None), (5, "", "x"), (6, " \n\t ", "x"), (7, LONG, "x"), (8, "three short words", "x"),
    (9, "ΣΑΣ Straße naïve \x1c ½ 🎉 don't <|endoftext|> end", "x"), (None, "no id but the same text", "x"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, n_words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def words_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def bytes_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
