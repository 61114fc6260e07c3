from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from docweave.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docweave-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def parse(text: str):
    """A JSON document with numbers as Decimal, so 1.5 and 1.50 compare equal."""
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def strip_nulls(value):
    """Drop NULL object fields at every depth (the engine leaves them out)."""
    if isinstance(value, dict):
        return {k: strip_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [strip_nulls(v) for v in value]
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    return value


def canonical(text: str) -> str:
    return json.dumps(strip_nulls(parse(text)), sort_keys=True, default=str)
