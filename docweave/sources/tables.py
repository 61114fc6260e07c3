"""Reading the source tables.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

KEYED_TABLES = (
    "area",
    "country",
    "account",
    "provider",
    "product",
    "supply_offer",
    "purchase_order",
    "order_line",
    "staff",
)
ALL_TABLES = KEYED_TABLES + ("process_log", "export_line", "key_constraint")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
