"""SimHash near-duplicates by pivot distance tables.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the text's shingles. Fingerprints that differ in few bits are linked.
For each distinct fingerprint the Hamming distances to a set of reference
fingerprints are computed once. Two fingerprints within k bits of each other are
within k in every such distance, so most pairs are discarded by their largest
difference in the table, and the exact distance is taken for the survivors only.

Pairs are looked for among fingerprints that agree in two of four 16-bit blocks,
as any two within two bits do. Where thousands share the same blocks, they are
linked through the fingerprints one bit away instead: two fingerprints within
two bits have such a neighbour in common, and a neighbour has at most 65 of them,
so a dense cloud costs as much per member as a sparse one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.scratch import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
N_PIVOTS = 8
LARGEST_BUCKET = 200
# Reference fingerprints: hashes of the numbers from 0 on, so that about half the bits differ between any two.
PIVOTS = [xxhash.xxh64_intdigest(str(i), SEED) - (1 << 63) for i in range(N_PIVOTS)]


def fingerprint_text(text: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """A text's fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(words_each)])) if len(words) >= words_each else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(shingle, SEED) for shingle in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[at : at + 50_000], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


@F.arrow_udf(T.LongType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(text) for text in texts.fill_null(b"").to_pylist()], pa.int64())


def fingerprint(text: str) -> Column:
    """Words are runs of characters other than ASCII white space, with A to Z in lower case."""
    return _fingerprint(F.col(text).cast("binary"))


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _pivot_distances(code: str) -> Column:
    """Distances to the pivots, one byte each, in one number."""
    parts = [F.shiftleft(_bits_apart(F.col(code), F.lit(pivot)).cast("long"), 8 * i) for i, pivot in enumerate(PIVOTS)]
    return sum(parts[1:], parts[0])


def _far_apart(a: str, b: str) -> Column:
    """The largest difference between two rows of the pivot table."""
    part = lambda name, i: F.shiftright(F.col(name), 8 * i).bitwiseAND(F.lit(255))
    return F.greatest(*[F.abs(part(a, i) - part(b, i)) for i in range(N_PIVOTS)])


def _blocks(code: str) -> Column:
    """A key for every two of the four 16-bit blocks."""
    block = lambda i: F.shiftrightunsigned(F.col(code), 16 * i).bitwiseAND(F.lit(65535))
    keys = [F.lit(n << 32) + F.shiftleft(block(i), 16) + block(j) for n, (i, j) in enumerate(combinations(range(4), 2))]
    return F.explode(F.array(*keys))


def links(codes: DataFrame) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints ``code`` just as all pairs within MAX_BITS would."""
    keyed = codes.select("code", _pivot_distances("code").alias("table"), _blocks("code").alias("key"))
    crowded = stored(keyed.groupBy("key").count().where(F.col("count") > LARGEST_BUCKET).select("key"), "crowded")
    dense = not crowded.isEmpty()
    sparse = keyed.join(crowded, "key", "left_anti") if dense else keyed
    left = sparse.select("key", F.col("code").alias("a"), F.col("table").alias("table_a"))
    right = sparse.select("key", F.col("code").alias("b"), F.col("table").alias("table_b"))
    near = (F.col("a") < F.col("b")) & (_far_apart("table_a", "table_b") <= MAX_BITS) & (_bits_apart(F.col("a"), F.col("b")) <= MAX_BITS)
    found = left.join(right, "key").where(near).select("a", "b")
    if dense:
        members = keyed.join(crowded, "key", "left_semi").select("code").distinct()
        flips = F.array(F.col("code"), *[F.col("code").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)])
        around = members.select("code", F.explode(flips).alias("middle"))
        first = around.groupBy("middle").agg(F.min("code").alias("a"), F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
        found = found.unionByName(first.select("a", F.explode("codes").alias("b")).where("a <> b"))
    return found.distinct()


def components(edges: DataFrame) -> DataFrame:
    """``code`` and ``root``, the smallest code that its links lead to, for every code that has a link.

    Each round hangs all neighbours of a code below the smallest of them, first the larger and then the
    smaller ones, until only stars are left; the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("code"), F.col("v").alias("root"))
        before = now


def _grouped(docs: DataFrame) -> DataFrame:
    """For every row its doc_id, ``digest`` of the text, ``code``, the ``root`` of its group, and ``component_id``."""
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("digest"), fingerprint("text").alias("code")), "fingerprints")
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = codes.join(components(links(codes)), "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(stored(roots.join(named, "root").select("code", "root", "component_id"), "owners"), "code")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest doc_id among all documents that links lead to, the document included.
    A NULL text counts as empty. Texts without words share the fingerprint 0 and are linked like any others.
    A document without an id takes part, but names a group only if no member has one (then NULL).
    """
    return _grouped(docs).select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Of each group of linked documents, the one with the smallest doc_id, with all its columns.

    Rows with one doc_id and different texts are different documents. Rows without a doc_id are kept as they are.
    """
    found = _grouped(docs).where("doc_id is not null").groupBy("root").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
    first = found.select("first.*").withColumnRenamed("digest", "__digest")
    kept = docs.withColumn("__digest", F.xxhash64("text")).join(first, ["doc_id", "__digest"], "left_semi").dropDuplicates(["doc_id", "__digest"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))
