from __future__ import annotations

import pytest

from docweave.llm.scratch import share_code

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) pairs or longer rows."""
    share_code(spark)

    def make(rows, schema=SCHEMA):
        width = len(schema.split(","))
        return spark.createDataFrame([tuple(row) + (None,) * (width - len(row)) for row in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Empty, missing, long, repeated and non-English texts, and documents without an id."""
    long = "the quick brown fox jumps over the lazy dog and runs. " * 3000
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Été à la plage ñ 漢字 😀\x00\x1c end"), (6, long), (7, long), (7, long),
        (None, "no id here"), (8, "x" * 1500 + "  y"), (9, "a b c a b c\na b c a b c\n#tag* $5 <b>"),
    ]
