"""The document-store sink and the run log."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from docweave.session import side_by_side
from docweave.sources.runlog import RunLog, StepFailed


def _docs(spark, n, parts=4):
    return spark.range(n).repartition(parts).select(
        F.col("id").alias("k"), F.to_json(F.struct(F.col("id").alias("K"))).alias("json_data")
    )


class Counting:
    """A made-up store client that takes at most ten documents at once."""

    def insert_many(self, collection, documents):
        assert len(documents) <= 10
        return len(documents)

    def replace_many(self, collection, ids, documents):
        assert len(ids) == len(set(ids)) == len(documents)
        return len(documents)

    def count(self, collection):
        return 7

    def close(self):
        pass


class Flaky:
    """A made-up store client that fails on its second batch."""

    def __init__(self):
        self.calls = 0

    def insert_many(self, collection, documents):
        self.calls += 1
        if self.calls == 2:
            raise ConnectionError("store unavailable")
        return len(documents)

    def replace_many(self, collection, ids, documents):
        return len(documents)

    def close(self):
        pass


def test_ids_continue_after_history(spark):
    history = spark.createDataFrame([(41, "s", "Succeeded", "p")], "process_id long, execution_step string, execution_status string, process_name string")
    log = RunLog(spark, os.path.join(tempfile.mkdtemp(prefix="docweave-log-"), "log"), history=history)
    assert log.append("p", "t", "Succeeded")["process_id"] == 42


# The made-up client above runs in Python workers, which cannot import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_audited_write_logs_the_written_count(spark):
    from docweave.sources.runlog import audited_write

    folder = tempfile.mkdtemp(prefix="docweave-log-")
    log = RunLog(spark, os.path.join(folder, "log"))
    out = os.path.join(folder, "out")
    entry = audited_write(log, "mapping_run", "build c collection", _docs(spark, 17), lambda d: d.write.parquet(out), "c")
    assert entry["documents"] == 17 and entry["execution_status"] == "Succeeded"
    assert spark.read.parquet(out).count() == 17


def test_steps_of_several_threads_are_logged_once_each(spark, tmp_path):
    log = RunLog(spark, f"{tmp_path}/log")

    def count(n: int) -> int:
        if n == 5:
            raise ValueError("made up for the test")
        return n

    step = lambda n: log.run_step("threads", f"step {n}", lambda: count(n))["documents"]
    assert side_by_side(step, range(5)) == list(range(5))
    with pytest.raises(StepFailed):
        side_by_side(step, [5])
    rows = log.appended().orderBy("execution_end_ts").collect()
    assert [row.process_id for row in rows] == [1, 2, 3, 4, 5, 6]
    assert sorted(row.execution_step for row in rows) == [f"step {n}" for n in range(6)] and rows[-1].execution_status == "Failed"
