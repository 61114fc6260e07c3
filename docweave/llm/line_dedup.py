"""Passages that repeat across documents, found line by line.

Texts are cut into lines, and lines into pieces: at the ends of sentences, and in
between at words whose hashes are the lowest around. Such places depend only on
the words nearby in the sentence, so a passage copied from its middle is cut as
the original is. Every line and piece is normalised and hashed, and equal digests
are grouped over the whole corpus. The earliest occurrence stays. Later ones are
removed: whole lines of any length, and parts of lines where the pieces form a
passage of MIN_WORDS words or more in a row.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fewer words than this recur in sentences that have nothing else in common.
MIN_WORDS = 10
# Scripts without spaces between words: each character counts as a word.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
PART = re.compile(rf"[^\s{UNSPACED}]+|\s+|[{UNSPACED}]")
SENTENCE_ENDS = frozenset(".!?\u3002\uff01\uff1f")
# A sentence is cut where a word's hash is lower than those of so many words on either side.
REACH = 4

FIELDS = [("high", pa.int64()), ("low", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("unit", pa.int64()), ("words", pa.int64()), ("line", pa.int64())]


def low_points(words: list[str], sentences: np.ndarray) -> np.ndarray:
    """Whether a word and the next one have a lower hash than all others within REACH, which belong to the same sentence."""
    hashes = np.array([crc32(word.encode("utf-8", "surrogatepass")) for word in words], np.uint64)
    # Pairs of words, since a text has few different words and their hashes would often tie.
    following = np.append(np.where(sentences[1:] == sentences[:-1], hashes[1:], 0), 0).astype(np.uint64)[: len(hashes)]
    hashes = (hashes * np.uint64(0x9E3779B97F4A7C15) + following) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(1)
    lowest = np.ones(len(hashes), bool)
    for step in range(1, REACH + 1):
        together = sentences[step:] == sentences[:-step]
        lowest[:-step] &= together & (hashes[:-step] < hashes[step:])
        lowest[step:] &= together & (hashes[step:] < hashes[:-step])
        lowest[:step] = lowest[-step:] = False
    return lowest


def cut(text: str) -> list[tuple[str, int, int, int, int, int]]:
    """(normalised text, start, end, number, words, whether it is a line) of each piece and line.

    A line of several pieces comes after them, with its first piece's number and no words of its own.
    """
    parts = PART.findall(text)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    places = np.flatnonzero([not part.isspace() for part in parts])
    if not len(places):
        return []
    words = [parts[i].lower() for i in places.tolist()]
    breaks = np.cumsum(["\n" in part for part in parts])[places]
    last_of_line = np.append(breaks[1:] != breaks[:-1], True)
    last = last_of_line | np.array([word[-1] in SENTENCE_ENDS for word in words])
    closing = np.flatnonzero(last | low_points(words, np.cumsum(last) - last))
    opening = places[np.append(0, closing[:-1] + 1)]
    starts, ends = np.append(0, ends)[opening].tolist(), ends[places[closing]].tolist()
    found, begin, first, line_begin = [], 0, 0, 0
    for number, (end, ends_line) in enumerate(zip((closing + 1).tolist(), last_of_line[closing].tolist())):
        found.append((" ".join(words[begin:end]), starts[number], ends[number], number, end - begin, int(ends_line and number == first)))
        begin = end
        if ends_line:
            if number > first:
                found.append((" ".join(words[line_begin:end]), starts[first], ends[number], first, 0, 1))
            first, line_begin = number + 1, end
    return found


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name, _ in FIELDS])))
def _units(texts: pa.Array) -> pa.Array:
    digests, places, offsets = [], [], [0]
    for text in texts.fill_null("").to_pylist():
        found = cut(text)
        digests += [xxhash.xxh3_128_digest(unit[0].encode("utf-8", "surrogatepass")) for unit in found]
        places.append(np.array([unit[1:] for unit in found], np.int64).reshape(-1, 5))
        offsets.append(len(digests))
    halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    columns = np.hstack([halves, np.concatenate([np.empty((0, 5), np.int64), *places])])
    values = pa.StructArray.from_arrays([pa.array(column) for column in columns.T.copy()], fields=[pa.field(*f) for f in FIELDS])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def units(text: str | Column) -> Column:
    """The pieces and lines of a text: digest, place, number in the text, words, and 1 for a whole line."""
    return _units.asNondeterministic()(text)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage to remove: doc_id, ``start``, ``end`` (code points, end exclusive), ``n_words``, ``first_doc_id``.

    A passage has ``min_words`` words or holds a whole repeated line. ``first_doc_id`` holds the earliest
    occurrence of its first piece. Documents rank by doc_id, and places within one by position. Case and white
    space don't count. Documents without an id are left out, and rows that repeat a doc_id are taken as one
    document. Documents with nothing to remove, NULL and empty texts among them, have no row.
    """
    # Cutting the texts twice takes less than keeping all units: they are larger than the texts.
    rows = docs.where("doc_id is not null").select("doc_id", F.explode(units("text")).alias("u")).select("doc_id", "u.*")
    digest = ["high", "low"]
    firsts = rows.groupBy(digest).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
    repeats = rows.join(firsts.where("n > 1"), digest).where(later).select("doc_id", "start", "end", "unit", "words", "line", F.col("first.doc_id").alias("first_doc_id"))
    repeats = repeats.repartition("doc_id").distinct()
    # Pieces in a row have the same difference between their number and their rank. A line ranks with its first piece.
    run = F.col("unit") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("unit"))
    passages = repeats.withColumn("run", run).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("n_words"),
        F.min_by("first_doc_id", F.struct("start", "end")).alias("first_doc_id"),
        F.max("line").alias("line"),
    )
    return passages.where((F.col("n_words") >= min_words) | (F.col("line") == 1)).drop("run", "line")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated passages. ``removed`` lists these as (start, end) in the original text."""
    spans = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    spans = spans.select(F.col("doc_id").alias("span_doc_id"), "removed")
    found = docs.drop("removed").join(spans, F.col("doc_id") == F.col("span_doc_id"), "left").drop("span_doc_id")
    state = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    between = lambda done, end: F.substring(F.col("text"), (done["at"] + 1).cast("int"), (end - done["at"]).cast("int"))
    cut = lambda done, span: F.struct(F.concat(done["text"], between(done, span["start"])).alias("text"), span["end"].alias("at"))
    left = F.aggregate("removed", state, cut, lambda done: F.concat(done["text"], between(done, F.length("text").cast("long"))))
    return found.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left))
