"""Materialising collections.

``write_collection`` writes data to a new folder of its own and reads it back,
so later steps start from the written data rather than recomputing the plan.

``Releases`` gives collections a stable name: a small numbered file lists the
folder that holds each one now. Publishing adds the next file, so a whole set of
collections changes at once, readers see the old set or the new one, and what
they have already opened stays readable. No data is ever deleted;
``superseded`` lists the folders that can be.

``replace_table`` does the same for one table of a catalog, by moving the
table's location to freshly written data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from docweave.session import FileExists, file_names, folder_ages, move_new, read_text, write_text


def new_version(path: str) -> str:
    """A folder of its own for each write, so that what was read from earlier ones stays readable."""
    return f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"


def write_collection(df: DataFrame, path: str) -> DataFrame:
    location = new_version(path)
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


class Releases:
    """Collections below ``root``, which every executor can reach, and the folder of each one's current contents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_releases"

    def _last(self) -> int:
        return max((int(name) for name in file_names(self.spark, self.log) if name.isdigit()), default=0)

    def current(self) -> dict[str, str]:
        """Each collection's folder."""
        last = self._last()
        return json.loads(read_text(self.spark, f"{self.log}/{last:08d}")) if last else {}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current()[name])

    def new_folder(self, name: str) -> str:
        """Where to write a collection's next contents. Nobody sees them before they are published."""
        return new_version(f"{self.root}/{name}")

    def publish(self, folders: Mapping[str, str], keep_others: bool = True) -> None:
        """Make ``folders`` the current contents, all at once. Collections not named stay, or else are gone."""
        while True:
            draft = f"{self.log}/draft-{uuid.uuid4().hex}"
            last = self._last()
            write_text(self.spark, draft, json.dumps({**(self.current() if keep_others else {}), **folders}))
            try:
                return move_new(self.spark, draft, f"{self.log}/{last + 1:08d}")
            except FileExists:
                continue  # Another run has published in the meantime: start again from its release.

    def superseded(self, age: timedelta) -> list[str]:
        """Folders older than ``age`` that are no collection's current contents, for the operator to remove."""
        used = set(self.current().values())
        names = [name for name in file_names(self.spark, self.root) if not name.startswith("_")]
        folders = {path: old for name in names for path, old in folder_ages(self.spark, f"{self.root}/{name}").items()}
        return sorted(path for path, old in folders.items() if old > age and path not in used)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and point ``table`` at it."""
    spark: SparkSession = df.sparkSession
    location = new_version(root)
    df.write.mode("errorifexists").parquet(location)
    name = _quote(table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)
