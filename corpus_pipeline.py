"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

Each stage takes the documents that the one before has kept and reads them from
Parquet, so a lost executor costs only its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.llm import byte_bpe, decontamination, quality_rules, secret_scan, simhash, token_counts
from docweave.llm.scratch import share_code, stored
from docweave.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers among those of their language and source."""
    return quality_rules.drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def keep_benchmark_free(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold less than half of every benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return secret_scan.redact_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, ``token_ids`` and ``decoded``, the bytes that the ids stand for."""
    return byte_bpe.round_trip(docs, token_counts.read_model(name=byte_bpe.RANK_FILE))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_benchmark_free),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of ``tables_dir`` through every stage and return the last one's result."""
    share_code(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
