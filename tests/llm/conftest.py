import os

import pytest

from tests.conftest import data_root

#: Texts made up for these tests: nulls, blanks, ties, repeated rows and one very long text.
ODD_TEXTS = [
    (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (4, "one"), (None, "a b c"), (5, "é" * 5000),
    (6, "x " * 30000), (7, "!!! ??? ..."), (8, "日本語 текст with Émile’s naïve café"), (9, "\x00 nul   line"),
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Texts with extra columns whose names clash with those the operators add."""
    rows = [(i, t, -1, "mine") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, kept_text string")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def texts_of(spark, folder):
    return spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet")).select("doc_id", "text")
