"""Spark session defaults and the shared working folder.

Jobs write collections, exports, the run log and the local document store
under one shared folder: ``<spark.checkpoint.dir>/docweave``. On a cluster
that setting names storage every executor can reach; it is read from the
session and never overridden. Only a local-mode session without the setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Joins broadcast a side only after adaptive execution has measured it: static
# estimates from file sizes never decide, and anything above the measured
# threshold stays a sort-merge join.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "docweave", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def side_by_side(action: Callable, items: Iterable, workers: int = 4) -> list:
    """Call ``action`` for each item, a few at a time, so that one Spark job's last tasks don't leave executors idle.

    Results come in the items' order. After a failure no further item is started, and the failure is raised.
    """
    with ThreadPoolExecutor(workers) as pool:
        return list(pool.map(action, items))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, set
    as its checkpoint folder; any other session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="docweave-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), "docweave", *parts])


def _file_system(spark: SparkSession, path: str):
    """A path and its own Hadoop file system, so that any shared storage will do."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = _file_system(spark, path)
    return bool(files.exists(hadoop_path))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    hadoop_path, files = _file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def folder_ages(spark: SparkSession, folder: str) -> dict[str, timedelta]:
    """For each folder directly inside, how long ago it last changed."""
    hadoop_path, files = _file_system(spark, folder)
    return {
        f"{folder}/{status.getPath().getName()}": timedelta(seconds=time.time() - status.getModificationTime() / 1000)
        for status in files.listStatus(hadoop_path)
        if status.isDirectory()
    }


def read_text(spark: SparkSession, path: str) -> str:
    """A small file, whole."""
    hadoop_path, files = _file_system(spark, path)
    stream = files.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    hadoop_path, files = _file_system(spark, path)
    stream = files.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class FileExists(Exception):
    pass


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file in one step. Raises ``FileExists`` if the new name is taken, so of two runs only one gets it."""
    jvm = spark.sparkContext._jvm
    source_path, _ = _file_system(spark, source)
    target_path, _ = _file_system(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = getattr(rename, "NONE")
    try:
        context.rename(source_path, target_path, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception.getClass().getName()):
            raise FileExists(target) from error
        raise
