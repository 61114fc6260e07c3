"""The run log: an append-only table of steps, statuses, errors and counts.

Rows keep the columns of the existing process log (``process_id``,
``execution_step``, ``execution_status``, ``process_name``,
``execution_end_ts``, ``error_code``, ``error_state``, ``error_message``,
``error_stack_text``) and add ``collection`` and ``documents``, the document
count a write produced. New rows are appended as Parquet files; earlier rows
are never rewritten. ``process_id`` continues after the largest id already
present, in the history table or among appended rows, so it follows write
order. One run writes its log from the Spark driver, one row per step; steps
may run in several threads.
"""

from __future__ import annotations

import datetime
import threading
import traceback
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.session import path_exists

SCHEMA = T.StructType(
    [
        T.StructField("process_id", T.LongType()),
        T.StructField("execution_step", T.StringType()),
        T.StructField("execution_status", T.StringType()),
        T.StructField("process_name", T.StringType()),
        T.StructField("execution_end_ts", T.TimestampNTZType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_state", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("error_stack_text", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("documents", T.LongType()),
    ]
)

SUCCEEDED = "Succeeded"
FAILED = "Failed"


@dataclass
class StepFailed(RuntimeError):
    step: str
    cause: BaseException

    def __str__(self) -> str:
        return f"step {self.step!r} failed: {self.cause}"


class RunLog:
    """Append-only run log stored under ``path``, continuing ``history``."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.history = history
        self._next: int | None = None
        self._writing = threading.Lock()

    def appended(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """History and appended rows together, in the log's full schema."""
        rows = self.appended()
        if self.history is None:
            return rows
        hist = self.history.select(
            *[F.col(f.name).cast(f.dataType) if f.name in self.history.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMA.fields]
        )
        return hist.unionByName(rows)

    def _allocate(self) -> int:
        if self._next is None:
            top = self.read().agg(F.max("process_id")).first()[0]
            self._next = (top or 0) + 1
        value = self._next
        self._next += 1
        return value

    def append(
        self,
        process_name: str,
        step: str,
        status: str,
        collection: str | None = None,
        documents: int | None = None,
        error: BaseException | None = None,
    ) -> dict:
        row = {
            "process_id": None,
            "execution_step": step,
            "execution_status": status,
            "process_name": process_name,
            "execution_end_ts": None,
            "error_code": None,
            "error_state": None,
            "error_message": None,
            "error_stack_text": None,
            "collection": collection,
            "documents": documents,
        }
        if error is not None:
            row["error_code"] = type(error).__name__
            state = getattr(error, "getSqlState", None)
            row["error_state"] = (state() if callable(state) else None) or "P0000"
            row["error_message"] = str(error)
            row["error_stack_text"] = "".join(traceback.format_exception(error))
        with self._writing:
            row["process_id"] = self._allocate()
            row["execution_end_ts"] = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
            self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return row

    def run_step(
        self,
        process_name: str,
        step: str,
        action: Callable[[], int | None],
        collection: str | None = None,
    ) -> dict:
        """Run ``action``; log success with its count after it returns, or log the failure and raise."""
        try:
            documents = action()
        except Exception as exc:
            self.append(process_name, step, FAILED, collection=collection, error=exc)
            raise StepFailed(step, exc) from exc
        return self.append(process_name, step, SUCCEEDED, collection=collection, documents=documents)


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``df`` and return how many rows the write produced, counted during the write."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def audited_write(
    log: RunLog,
    process_name: str,
    step: str,
    docs: DataFrame,
    write: Callable[[DataFrame], None],
    collection: str | None = None,
) -> dict:
    """Write ``docs``, then log the step with the rows the write produced; log and raise on failure."""
    return log.run_step(process_name, step, lambda: counted_write(docs, write), collection=collection)
