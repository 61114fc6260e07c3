"""Quality rules: fixed limits, then robust outlier detection per language and source.

Each text becomes a vector of transformed statistics. For every language and
source, a minimum-covariance-determinant estimate finds the centre and spread of
the tightest three quarters of the documents: start from medians and from several
small subsets, then repeatedly keep the documents nearest to the centre and
estimate again from those. After two steps only the start with the least
determinant goes on, until its determinant no longer falls. A document far from
its own group's centre, by Mahalanobis distance, is rejected. Every step is an
aggregate over all rows.

A group's estimate is mixed with its language's, and that with the one of all
documents, as if PRIOR documents of the wider group belonged to it. That settles
groups of a few documents and hardly moves large ones.
"""

from __future__ import annotations

from functools import reduce
from operator import mul
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.scratch import broadcast_if_few, stored
from docweave.llm.text_statistics import ratios, text_statistics

# The vector's parts, each with the least standard deviation that a group is given: a group of near-identical
# documents, or one where a statistic is always 0, must not turn ordinary variation into outliers.
PARTS = {
    "word_length": 0.04,
    "symbol_share": 0.03,
    "dup_line_share": 0.12,
    "repeat_share": 0.1,
    "capital_share": 0.03,
    "mark_share": 0.03,
}
P = len(PARTS)
FLOORS = np.array([*PARTS.values()])
CORE = 0.75
SUBSETS = 3
SUBSET_SHARE = 16
FIRST_STEPS = 2
# A step must lessen the logarithm of a determinant by this much to count as progress.
PROGRESS = 0.01
MAX_DISTANCE = 8.0
PRIOR = 200
BROADCAST_GROUPS = 20_000
# The median of a chi-squared variable with P degrees of freedom (Wilson and Hilferty's approximation).
MEDIAN_DISTANCE = P * (1 - 2 / (9 * P) + NormalDist().inv_cdf(0.5) * (2 / (9 * P)) ** 0.5) ** 3

LOWER = [(i, j) for i in range(P) for j in range(i + 1)]


def base_failed(counts: str) -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < 50) | (100 * repeated > 50 * n)


def vector(counts: str) -> Column:
    """Shares as square roots, the word length as a logarithm: their spread then hardly depends on their size."""
    found = ratios(counts)
    return F.array(*[F.log(F.greatest(found[name], F.lit(1.0))) if name == "word_length" else F.sqrt(found[name]) for name in PARTS])


def _squared_distance(v: str, centre: str, whitening: str) -> Column:
    away = [F.col(v)[i] - F.col(centre)[i] for i in range(P)]
    parts = [sum((F.col(whitening)[i * (i + 1) // 2 + j] * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(P)]
    return sum((part * part for part in parts), F.lit(0.0))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _whitening(covariances: pa.Array) -> pa.Array:
    """The lower triangle that turns a distance from the centre into independent parts of unit variance."""
    out = []
    for lower in covariances.to_pylist():
        cov = np.zeros((P, P))
        for (i, j), x in zip(LOWER, lower):
            cov[i, j] = cov[j, i] = x
        cov += np.diag(np.maximum(FLOORS**2 - np.diag(cov), 0) + 1e-9)
        values, vectors = np.linalg.eigh(cov)
        cov = (vectors * np.maximum(values, FLOORS.min() ** 2 / 4)) @ vectors.T
        inverse = np.linalg.inv(np.linalg.cholesky(cov))
        out.append([float(inverse[i, j]) for i, j in LOWER])
    return pa.array(out, pa.list_(pa.float64()))


def _estimated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's ``centre`` and ``covariance`` (lower triangle), from all its rows."""
    mean = lambda *parts: F.avg(reduce(mul, [F.col("v")[i] for i in parts]))
    sums = rows.groupBy(keys).agg(F.array(*[mean(i) for i in range(P)]).alias("centre"), F.array(*[mean(i, j) for i, j in LOWER]).alias("products"))
    cov = F.array(*[F.col("products")[at] - F.col("centre")[i] * F.col("centre")[j] for at, (i, j) in enumerate(LOWER)])
    return sums.select(*keys, "centre", cov.alias("covariance"))


def _ready(estimates: DataFrame) -> DataFrame:
    """Estimates with ``whitening`` and ``size``, the logarithm of the determinant."""
    diagonal = [F.log(F.col("whitening")[at]) for at, (i, j) in enumerate(LOWER) if i == j]
    return estimates.withColumn("whitening", _whitening("covariance")).withColumn("size", -2 * sum(diagonal[1:], diagonal[0]))


def _levels() -> Column:
    """A document counts for its language and source, for its language, and for all documents."""
    name = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("null"))
    return F.array(
        F.struct(F.lit(2).alias("level"), F.concat_ws("\n", name("lang"), name("source")).alias("group")),
        F.struct(F.lit(1).alias("level"), name("lang").alias("group")),
        F.struct(F.lit(0).alias("level"), F.lit("").alias("group")),
    )


GROUP = ["level", "group"]
START = [*GROUP, "start"]


def _beside(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with what ``groups``, a stored table, has for their group. One group holds all rows, so unless
    there are too many groups to broadcast, rows stay where they are."""
    return rows.join(broadcast_if_few(groups, BROADCAST_GROUPS), keys)


def _starts(each: DataFrame) -> DataFrame:
    """A first estimate of every group from its medians and quartile ranges, and more from small parts of it."""
    quartiles = [F.percentile_approx(F.col("v")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i in range(P)]
    scale = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(float(FLOORS[i]))) for i in range(P)]
    medians = each.groupBy(GROUP).agg(*quartiles).select(
        *GROUP,
        F.lit(0).cast("long").alias("start"),
        F.array(*[F.col(f"q{i}")[1] for i in range(P)]).alias("centre"),
        F.array(*[scale[i] * scale[i] if i == j else F.lit(0.0) for i, j in LOWER]).alias("covariance"),
    )
    part = F.pmod(F.xxhash64("v"), F.lit(SUBSET_SHARE)) + 1
    return medians.unionByName(_estimated(each.withColumn("start", part).where(F.col("start") <= SUBSETS), START))


def _step(each: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the CORE share of each group that is nearest to the old ones."""
    near = _beside(each, estimates.select(*START, "centre", "whitening"), GROUP)
    near = near.select(*START, "v", _squared_distance("v", "centre", "whitening").alias("d"))
    limits = stored(near.groupBy(START).agg(F.percentile_approx("d", CORE, 1000).alias("limit")), "limits")
    return stored(_ready(_estimated(_beside(near, limits, START).where("d <= limit"), START)), "estimates")


def _tightest(each: DataFrame) -> DataFrame:
    """For each group the estimate with the least determinant."""
    estimates = stored(_ready(_starts(each)), "estimates")
    for _ in range(FIRST_STEPS):
        estimates = _step(each, estimates)
    columns = [c for c in estimates.columns if c not in GROUP]
    best = stored(estimates.groupBy(GROUP).agg(F.min_by(F.struct(*columns), F.struct("size", "start")).alias("best")).select(*GROUP, "best.*"), "estimates")
    moving, done = best, []
    while not moving.isEmpty():
        after = _step(each, moving).withColumnRenamed("size", "new_size")
        both = moving.select(*START, "size").join(after, START)
        better = F.col("new_size") < F.col("size") - PROGRESS
        done.append(moving.join(both.where(~better), START, "left_semi"))
        moving = stored(both.where(better).drop("size").withColumnRenamed("new_size", "size").select(*moving.columns), "estimates")
    return reduce(DataFrame.unionByName, done) if done else best


def _mixed(weight: Column, own: str, wide: str) -> tuple[Column, Column]:
    """Centre and covariance of a group of which the share ``weight`` is like ``own`` and the rest like ``wide``."""
    a, b = F.col(own), F.col(wide)
    away = [a["centre"][i] - b["centre"][i] for i in range(P)]
    mix = lambda x, y: weight * x + (1 - weight) * y
    cov = [mix(a["covariance"][at], b["covariance"][at]) + weight * (1 - weight) * away[i] * away[j] for at, (i, j) in enumerate(LOWER)]
    return F.array(*[mix(a["centre"][i], b["centre"][i]) for i in range(P)]), F.array(*cov)


def fit(rows: DataFrame) -> DataFrame:
    """Estimates from ``rows`` of lang, source and v: one row per lang and source with its centre and whitening."""
    each = rows.select("v", F.inline(_levels()))
    tight = stored(_tightest(each), "estimates")
    # The core spreads less than its group. Widen it until the group's median distance is that of a normal one.
    near = _beside(each, tight, GROUP).select(*GROUP, _squared_distance("v", "centre", "whitening").alias("d"))
    wide = near.groupBy(GROUP).agg(F.count("*").alias("n"), F.greatest(F.percentile_approx("d", 0.5, 1000) / MEDIAN_DISTANCE, F.lit(1.0)).alias("wide"))
    spread = F.transform("covariance", lambda x: x * F.col("wide")).alias("covariance")
    found = stored(tight.join(wide, GROUP).select(*GROUP, "n", F.struct("centre", spread).alias("own")), "estimates")

    of = lambda level: found.where(F.col("level") == level).select(F.col("group").alias(f"group{level}"), F.col("n").alias(f"n{level}"), F.col("own").alias(f"own{level}"))
    names = [F.element_at(_levels(), at)["group"].alias(f"group{level}") for at, level in enumerate((2, 1, 0), 1)]
    groups = rows.select("lang", "source").distinct().select("lang", "source", *names)
    for level in range(3):
        groups = groups.join(of(level), f"group{level}")
    share = lambda level: F.col(f"n{level}") / (F.col(f"n{level}") + PRIOR)
    language = groups.withColumn("wide", F.struct(*[c.alias(n) for c, n in zip(_mixed(share(1), "own1", "own0"), ("centre", "covariance"))]))
    centre, covariance = _mixed(share(2), "own2", "wide")
    mixed = language.select("lang", "source", centre.alias("centre"), covariance.alias("covariance"))
    return stored(mixed.select("lang", "source", "centre", _whitening("covariance").alias("whitening")), "estimates")


def judge(rows: DataFrame, estimates: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``rows`` of lang, source, counts, v and others, with ``distance`` and ``kept``."""
    own = estimates.select(F.col("lang").alias("own_lang"), F.col("source").alias("own_source"), "centre", "whitening")
    same = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    found = rows.join(broadcast_if_few(own, BROADCAST_GROUPS), same, "left").drop("own_lang", "own_source")
    distance = F.coalesce(F.sqrt(_squared_distance("v", "centre", "whitening")), F.lit(0.0))
    found = found.withColumn("distance", distance).drop("centre", "whitening")
    return found.withColumn("base_failed", base_failed("counts")).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))


def _measured(docs: DataFrame, *carried: Column) -> DataFrame:
    rows = docs.select("lang", "source", *carried, text_statistics("text").alias("counts"))
    return rows.withColumn("v", vector("counts"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed``, ``distance`` and ``kept``.

    A NULL text has no words and fails. A NULL language or source is a group of its own. Repeated documents
    each get the same verdict. Other columns are not carried.
    """
    rows = stored(_measured(docs, F.col("doc_id")), "statistics")
    return judge(rows, fit(rows.where(~base_failed("counts")))).select("doc_id", "counts.*", "distance", "base_failed", "kept")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    sample = stored(_measured(docs), "statistics")
    estimates = fit(sample.where(~base_failed("counts")))
    rows = _measured(docs, F.struct(*docs.columns).alias("row"))
    return judge(rows, estimates).where("kept").select("row.*")
