import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table like ``documents`` from (doc_id, text) pairs, with columns whose names clash with results."""

    def build(rows, **extra):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, "en", "site", None if t is None else len(t)) for i, t in rows]
        df = spark.createDataFrame(full, schema)
        for name, value in extra.items():
            df = df.selectExpr("*", f"{value} AS {name}")
        return df

    return build


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
