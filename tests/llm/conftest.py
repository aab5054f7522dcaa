import os

import pytest


@pytest.fixture(scope="session")
def model():
    from civicpanel.llm.pieces import read_model
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture
def documents(spark):
    """Builds a documents table with a column that the operators don't know."""
    def build(rows):
        return spark.createDataFrame([(i, t, s, "kept") for i, t, s in rows],
                                     "doc_id long, text string, source string, size string")
    return build
