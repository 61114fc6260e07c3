"""Judging JSON lines, and exporting and re-importing documents without loss."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

# Made-up lines for the test, several deliberately malformed.
CASES = [
    ('{"a":1}', True),
    ('  {"a": [1, {"b": null}]}  ', True),
    ("{}", True),
    ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1}}', False),
    ('{"a":1}] x [{}', False),
    ('{"a":1},{"b":2}', False),
    ("[1,2]", False),
    ("3", False),
    ('"text"', False),
    ("null", False),
    ('{"a":', False),
    ("{'a':1}", False),
    ('{"a":NaN}', False),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "el_collection string, el_file string, el_lineno bigint, el_line string")


def test_add_field_and_serialize(spark):
    from docweave.functions.documents import add_field, serialize

    docs = spark.createDataFrame([(1,)], "K long").select(F.struct("K").alias("document"))
    with pytest.raises(ValueError):
        add_field(docs, "k", F.lit(2))
    out = serialize(add_field(docs, "EXTRA", F.array(F.lit(1))))
    assert out.first()["json_data"] == '{"K":1,"EXTRA":[1]}'
