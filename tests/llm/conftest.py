import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of documents from (doc_id, text) rows, with extra columns whose names clash with results."""
    def build(rows):
        return spark.createDataFrame([(i, t, 7, "x") for i, t in rows],
                                     "doc_id long, text string, n_tokens int, spans string").repartition(3)
    return build
