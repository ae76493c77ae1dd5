import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Make documents from (doc_id, text) rows, with a column whose name the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, found string")

    return make
