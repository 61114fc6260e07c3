"""What jobs share with the executors: intermediate tables and this package's code."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back, so that later steps start from the files.

    The files live on storage that outlasts any executor; a lost one costs only its running tasks.
    """
    path = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """A stored table of narrow rows, sent to every executor if it is small. Then what it is joined to doesn't move."""
    return F.broadcast(df) if df.count() <= rows else df


def field_type(df: DataFrame, column: str) -> str:
    """A column's type, as a schema string names it."""
    return df.schema[column].dataType.simpleString()


_shared_with: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python processes import it by name."""
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="docweave-"), "docweave"), "zip", root, "docweave"))
        _shared_with.add(context.applicationId)
