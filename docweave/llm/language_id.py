"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document's own
list is compared with each profile: every n-gram adds how many places it is out,
and one that the profile lacks adds the most. The language with the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.token_counts import slices

PROFILE = 300
MAX_N = 3
SLICE_CHARS = 1_000_000
HELD_GRAMS = 2_000_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, its letter's number, or 1 for anything else."""
    points = np.arange(0x110000, dtype=np.int64) + 2
    points[[i for i in range(0x110000) if not chr(i).isalpha()]] = 1
    return points


def grams(text: str) -> np.ndarray:
    """The n-grams of 1 to MAX_N letters in a text, with the edges of words as a sign of their own.

    Each is one number of 21 bits a sign. Case doesn't count, and grams without a letter are left out.
    """
    signs = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    signs = signs[np.concatenate([[True], (signs[1:] != 1) | (signs[:-1] != 1)])]
    found, gram = [signs[signs > 1]], signs
    for n in range(1, MAX_N):
        gram = (gram[:-1] << 21) | signs[n:]
        found.append(gram)
    return np.concatenate(found) if len(found[0]) else np.zeros(0, np.int64)


def _ranked(values: np.ndarray, size: int) -> np.ndarray:
    """The most frequent values, first the most frequent; ties by value."""
    found, counts = np.unique(values, return_counts=True)
    return found[np.lexsort((found, -counts))[:size]]


def learn_profiles(samples: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams in order, from all rows of ``lang`` and ``text``.

    The result has at most ``size`` numbers for each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        n_held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                values, back = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([part[1] for part in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
            for part in slices(map(len, texts), SLICE_CHARS):
                by_lang: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(langs[part], texts[part]):
                    by_lang.setdefault(lang, []).append(grams(text))
                for lang, found in by_lang.items():
                    held.setdefault(lang, []).append(np.unique(np.concatenate(found), return_counts=True))
                    n_held += len(held[lang][-1][0])
                if n_held > HELD_GRAMS:
                    yield from flush()
                    n_held = 0
        yield from flush()

    counts = samples.where("lang is not null").select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", order).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for lang, gram in top.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(found, np.int64) for lang, found in profiles.items()}


class Profiles:
    """Ranks of every profile's n-grams in one table."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([np.zeros(1, np.int64), *profiles.values()]))
        self.ranks = np.full((len(self.langs), len(self.grams)), -1, np.int64)
        for row, lang in zip(self.ranks, self.langs):
            row[np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str) -> tuple[str, float]:
        """The nearest language, and how much nearer it is than the second: 0.5 for a tie, up to 1."""
        own = _ranked(grams(text), self.size)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        places = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        order = np.argsort(places, kind="stable")
        if len(order) == 1:
            return self.langs[0], 1.0
        best, second = places[order[0]], places[order[1]]
        return self.langs[order[0]], float(second / (best + second)) if second else 0.5


def nearest_language(text: str | Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score``. A text without letters, or NULL, is ``und`` with score 0."""
    table = Profiles(profiles)
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        found = [table.nearest(value) for value in texts.fill_null("").to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return run.asNondeterministic()(text)


def languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, ``held_out``, ``lang_pred`` and ``score``, learned from those not held out.

    ``held_out`` is an expression over doc_id; a document without an id is held out. Of equally near languages the
    first by name is taken. Repeated rows each get a row, and each counts when profiles are learned. Without any
    known language all documents are ``und``.
    """
    held_out = F.coalesce(held_out, F.lit(True))
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), nearest_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
