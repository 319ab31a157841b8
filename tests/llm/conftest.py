import os

import pytest

#: Made-up texts with the awkward cases: null, empty, blank, repeats, non-ASCII letters, special strings, one very long text.
ODD_TEXTS = [
    None, "", " \t\r\n", "one", "one two", "One  TWO\nthree", "one two three", "onetwothree", "a a a a a a", "aaaa aaa",
    "<|endoftext|>x <|endoftext|>", "ÉCOLE école 中文。日本 ñandú 🙂", "don't we'll  stop-- now!!", "x" * 5000, "word " * 30_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents of every awkward text, with nulls and repeated rows, and extra columns whose names clash with working columns."""
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 3}", "en", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[6], (100, ODD_TEXTS[6], "s1", None, None), (None, "one two three", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long").withColumn("n", rows_n()).repartition(3)


def rows_n():
    from pyspark.sql import functions as F

    return F.lit("clash")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)
