import os

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from texts, or from (id, text, source) rows."""
    def make(rows):
        rows = [(k, r, "a") if not isinstance(r, tuple) else r for k, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")
    return make


@pytest.fixture(scope="session")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()

