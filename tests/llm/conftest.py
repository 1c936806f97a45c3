"""Small document tables with odd rows; all texts are made up for the tests."""

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, "
          "kept boolean, size long, label int, target double")
PASSAGE = " ".join(f"shared{i}" for i in range(20))


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every column, empty and blank texts, a long text, ties, repeated rows and ids."""
    texts = {
        1: "one two three four", 2: "one  two\tthree\nfour", 3: None, 4: "", 5: " \n\t ", 6: "ONE two three four",
        7: f"start {PASSAGE} end", 8: f"{PASSAGE} other tail words", 9: "word " * 30_000, 10: "a|b # c % <d>",
        11: "line here\nline here\nline there", 12: "é 日本 🙂 don't x y  z", 13: "same same same same same",
    }
    rows = [(i, t, None if i == 3 else "en", None if i % 4 == 0 else f"s{i % 3}", i, 9.0, True, -1, 7, None)
            for i, t in texts.items()]
    return rows + [rows[0], (1, "another text under a used id", *rows[0][2:]), (None, "one two three four", *[None] * 8),
                   (None, None, *[None] * 8)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
