"""Structured Streaming jobs over files that arrive in a folder.

Every query keeps a checkpoint, so a restart resumes at the first batch that
did not commit. Output is written per micro-batch into a folder named by the
batch id, in overwrite mode: when a restart replays a batch, its output is
replaced rather than added, so each row lands exactly once.

* ``start_jsonl_import`` judges arriving export lines and writes good
  documents, partitioned by collection, and malformed lines to quarantine.
* ``start_order_documents`` keeps purchase-order documents current as order
  lines arrive: each order's line numbers are keyed streaming state, a batch
  rebuilds only the orders it touched and writes them as a new version;
  readers take the latest version of each order (``current_order_documents``).
* ``start_run_monitor`` keeps per-step attempt counts and the latest outcome
  of the run log as streaming state and rewrites the small summary table
  after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docweave.functions.documents import row_fields, to_document, to_json_text
from docweave.operators.references import one_row_per_key
from docweave.operators.runlog import normalized_status
from docweave.session import path_exists
from docweave.sources.collections import write_collection
from docweave.sources.jsonl import sorted_out


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def start_jsonl_import(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = sorted_out(batch).persist()
        good = flagged.where("good").drop("good")
        bad = flagged.where(~F.col("good")).select("collection", "el_file", "el_lineno", F.col("json_data").alias("line"))
        good.write.mode("overwrite").partitionBy("collection").parquet(_batch_path(output, batch_id))
        bad.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        flagged.unpersist()

    return _trigger(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now).start()


def imported_documents(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("collection", "el_file", "el_lineno", "json_data")


LINES = "array<struct<ol_orderkey:bigint,ol_linenumber:bigint>>"


def _order_documents(orders: DataFrame, columns: list[str], version: int) -> DataFrame:
    """Documents of orders that carry their lines as ``order_line``."""
    document = to_document(row_fields(orders, [*columns, "order_line"]))
    return orders.select("po_orderkey", "order_line", to_json_text(document).alias("json_data"), F.lit(version).cast("bigint").alias("version"))


def start_order_documents(
    spark: SparkSession,
    orders: DataFrame,
    source: str,
    schema: T.StructType,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one document per distinct order current as its lines stream in.

    Identical repeated order rows merge; where one order key carries
    conflicting rows, the greatest row is kept, so the result is the same
    whatever the order of arrival.

    Each order's line numbers are streaming state keyed by order key, kept by
    Spark's own aggregation, so a batch rewrites only the orders it touches.
    ``state`` holds the orders, stored once at every start, and the document
    versions, one folder per batch; batch ``-1`` holds every order with no lines
    yet. Lines naming no known order stay in state but never make a document.
    """
    orders = write_collection(one_row_per_key(orders, ["po_orderkey"]), f"{state.rstrip('/')}/orders")
    docs_root = f"{state.rstrip('/')}/documents"
    if not path_exists(spark, _batch_path(docs_root, -1)):
        initial = _order_documents(orders.withColumn("order_line", F.array().cast(LINES)), orders.columns, -1)
        initial.write.mode("overwrite").parquet(_batch_path(docs_root, -1))

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).where(F.col("ol_orderkey").isNotNull())
    # A list of plain numbers would leave out lines without one.
    numbers = F.sort_array(F.collect_list(F.struct("ol_linenumber")))
    merged = lines.groupBy(F.col("ol_orderkey").alias("po_orderkey")).agg(numbers.alias("numbers"))

    def write(changed: DataFrame, batch_id: int) -> None:
        entries = F.transform("numbers", lambda n: F.struct(F.col("po_orderkey").alias("ol_orderkey"), n["ol_linenumber"].alias("ol_linenumber")))
        affected = orders.join(changed.select("po_orderkey", entries.cast(LINES).alias("order_line")), "po_orderkey")
        _order_documents(affected, orders.columns, batch_id).write.mode("overwrite").parquet(_batch_path(docs_root, batch_id))

    writer = merged.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_order_documents(spark: SparkSession, state: str) -> DataFrame:
    """The latest version of each order's document."""
    versions = spark.read.parquet(f"{state.rstrip('/')}/documents")
    latest = versions.groupBy("po_orderkey").agg(F.max("version").alias("version"))
    return versions.join(latest, ["po_orderkey", "version"]).select("po_orderkey", "order_line", "json_data")


def start_run_monitor(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per (process, step) counts and latest outcome, as streaming state."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(source)
    status = normalized_status(F.col("execution_status"))
    summary = log.groupBy("process_name", "execution_step").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(status == "Succeeded", F.lit(1))).alias("succeeded"),
        F.count(F.when(status == "Failed", F.lit(1))).alias("failed"),
        F.max(F.struct(F.col("process_id"), status.alias("s"), F.col("execution_end_ts").alias("ts"))).alias("latest"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "process_name",
            "execution_step",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("succeeded").cast("bigint").alias("succeeded"),
            F.col("failed").cast("bigint").alias("failed"),
            F.col("latest.s").alias("last_status"),
            F.col("latest.ts").cast("timestamp_ntz").alias("last_end_ts"),
        ).write.mode("overwrite").parquet(output)

    writer = summary.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
