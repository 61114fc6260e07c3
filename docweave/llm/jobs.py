"""Corpus jobs, each a function of ``(spark, tables_dir)`` over the whole tables in that folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    language_id,
    line_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    url_filters,
    vector_codes,
    whitening,
)
from docweave.llm.scratch import share_code, stored
from docweave.sources.tables import read_table

TOKEN_LIMIT = 4096
# Labels that one broadcast may hold.
BROADCAST_LABELS = 100_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return read_table(spark, tables_dir, name)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and how many of its characters fit into the token limit."""
    table = token_counts.prefix_tokens(_table(spark, tables_dir, "documents"), token_counts.read_model())
    counted = table.withColumn("n_tokens", token_counts.token_count("prefix_tokens"))
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.fitting_chars("prefix_tokens", TOKEN_LIMIT).alias("fitting_chars"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    found = quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def token_ids(docs: DataFrame) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    coded = byte_bpe.round_trip(docs, token_counts.read_model(name=byte_bpe.RANK_FILE))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document through the byte-level encoder and back."""
    return token_ids(_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secret_scan.secret_report(_table(spark, tables_dir, "documents"))
    known = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("found")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item that they hold."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _fold(folds: int, held: int) -> Column:
    """Whether a document's id falls into the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document would be labelled good, learned from four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scores = quality_classifier.quality_scores(docs, labels, _fold(5, 0))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's most likely language, learned from three quarters of the documents."""
    return language_id.languages(_table(spark, tables_dir, "documents"), _fold(4, 2))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL. A page is labelled as the document with its id is: bad if that is
    of low quality or toxic."""
    labels = _table(spark, tables_dir, "labels")
    bad = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_filters.url_verdicts(_table(spark, tables_dir, "pages"), bad)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document already has, with their places in the original texts."""
    return line_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one row each."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    each = found.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened"), "explained", "identity_error")
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the texts to learn from."""
    formatted = chat_format.format_conversations(conversations).select("conv_id", "segments", chat_format.full_text("segments").alias("formatted"))
    read = formatted.select(
        "conv_id",
        "formatted",
        chat_format.read_turns("formatted").alias("turns"),
        F.array_join(chat_format.learned_texts("segments"), "").alias("learned"),
    )
    line = lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code, how much it loses, and how much all embeddings with the same label lose."""
    rows = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.learn_codebooks(rows)
    coded = stored(vector_codes.encode(rows, codebooks, carried=["label"]), "vector-codes")
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label"), "label-errors")
    few = labels.count() <= BROADCAST_LABELS
    values = [] if codebooks is None else codebooks.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
    joined = coded.join(F.broadcast(labels) if few else labels, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
