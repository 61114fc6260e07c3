"""Column and document profiles, to plan typed loading and store limits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.documents import key_text
from docweave.limits import MAX_LENGTH
from docweave.operators.keys import union_all
from docweave.sqlfiles import load

# DuckDB statement of the column profile of the keyed tables.
COLUMN_STATISTICS_SQL = load(__package__, "column_statistics.sql")


def column_profile(tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]] = MAX_LENGTH) -> DataFrame:
    """Per (table, column): NULLs, longest string, rows over the declared length, exact distinct values.

    Each table's other figures come from one aggregate. For distinct values,
    every value stands beside its column's name, and only what is distinct
    within a task is shuffled.
    """
    parts, held = [], []
    for table, df in tables.items():
        table = table.lower()
        aggs = []
        for f in df.schema.fields:
            c = F.col(f.name)
            is_text = isinstance(f.dataType, T.StringType)
            limit = limits.get(table, {}).get(f.name.lower())
            aggs.append(
                F.struct(
                    F.lit(f.name.lower()).alias("column_name"),
                    F.count(F.when(c.isNull(), F.lit(1))).alias("null_rows"),
                    (F.max(F.char_length(c)) if is_text else F.lit(None)).cast("int").alias("max_length"),
                    (F.count(F.when(F.char_length(c) > limit, F.lit(1))) if (is_text and limit is not None) else F.lit(None))
                    .cast("bigint")
                    .alias("over_limit"),
                )
            )
        values = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        held.append(df.select(F.lit(table).alias("table_name"), F.inline(values)))
        row = df.agg(F.array(*aggs).alias("p"))
        parts.append(
            row.select(F.explode("p").alias("p")).select(
                F.lit(table).alias("table_name"),
                "p.column_name",
                F.col("p.null_rows").cast("bigint").alias("null_rows"),
                "p.max_length",
                "p.over_limit",
            )
        )
    columns = ["table_name", "column_name"]
    distinct = union_all(held).distinct().groupBy(columns).agg(F.count("value").alias("distinct_values"))
    return union_all(parts).join(distinct, columns, "left").fillna(0, "distinct_values")


def document_sizes(docs: DataFrame, key_columns: Sequence[str], collection: str, limit: int) -> DataFrame:
    """One row: the largest document's UTF-8 size and key, and how many exceed ``limit`` bytes."""
    size = F.octet_length(F.col("json_data"))
    return docs.agg(
        F.max(size).alias("largest_bytes"),
        F.max_by(key_text(list(key_columns), null_as_empty=True), size).alias("largest_key"),
        F.count(F.when(size > limit, F.lit(1))).alias("over_limit"),
    ).select(
        F.lit(collection).alias("collection"),
        F.col("largest_bytes").cast("double").alias("largest_bytes"),
        "largest_key",
        F.col("over_limit").cast("bigint").alias("over_limit"),
    )


def size_profile(docs: DataFrame, collection: str, array_columns: Sequence[str]) -> DataFrame:
    """One row: documents, total, mean and largest UTF-8 bytes, and key-array entries of a collection."""
    size = F.octet_length(F.col("json_data"))
    entries = F.lit(0)
    for c in array_columns:
        entries = entries + F.size(F.col(c))
    return docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
        F.sum(entries).alias("key_entries"),
    ).select(
        F.lit(collection).alias("collection"),
        F.col("documents").cast("bigint").alias("documents"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.when(F.col("documents") > 0, F.col("total_bytes") / F.col("documents")).cast("double").alias("avg_bytes"),
        F.col("max_bytes").cast("bigint").alias("max_bytes"),
        F.coalesce(F.col("key_entries"), F.lit(0)).cast("bigint").alias("key_entries"),
    )
