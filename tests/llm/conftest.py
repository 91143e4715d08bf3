import os

import pytest


@pytest.fixture(scope="session")
def texts_of():
    """Builds a documents table of given texts, with an extra column whose name clashes."""
    def build(spark, texts, source="a"):
        rows = [(k, t, "en", source, None if t is None else len(t), k % 3) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label int")
    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
