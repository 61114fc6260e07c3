"""Text quality by a sparse ensemble of rules.

Shallow trees grown on labelled documents give the candidate rules: every path
from a root is a conjunction of limits on text statistics. A logistic regression
with a lasso penalty then weighs the rules and drops most of them. What is left
is compiled into one Spark expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.scratch import stored
from docweave.llm.text_statistics import ratios, text_statistics

MAX_TRAINING_ROWS = 50_000
N_TREES = 12
DEPTH = 3
LASSO = 0.002

Limits = tuple[tuple[int, bool, float], ...]


@dataclass
class RuleEnsemble:
    """Weighted rules. A rule is a set of limits: (statistic's number, whether it must be at most the limit, limit)."""

    rules: list[tuple[Limits, float]]
    intercept: float

    def score(self, features: Column) -> Column:
        """The chance of label 1, from an array of statistics."""
        total = reduce(lambda a, b: a + b, [F.when(_holds(limits, features), weight).otherwise(0.0) for limits, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(limits: Limits, features: Column) -> Column:
    tests = [features[i] <= limit if at_most else features[i] > limit for i, at_most, limit in limits]
    return reduce(lambda a, b: a & b, tests)


def _paths(node, above: dict[tuple[int, bool], float]) -> set[Limits]:
    """The limits that lead to each node below ``node``; of several for one statistic and side, the tightest."""
    if not node.getClass().getSimpleName().startswith("Internal"):
        return set()
    split, found = node.split(), set()
    for at_most, child in ((True, node.leftChild()), (False, node.rightChild())):
        limits = {**above, (split.featureIndex(), at_most): float(split.threshold())}
        found.add(tuple(sorted((i, side, limit) for (i, side), limit in limits.items())))
        found |= _paths(child, limits)
    return found


def fit(samples: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Train on rows of ``features`` (array of doubles), ``label`` (0 or 1) and ``at`` (a hash that picks the sample).

    At most about ``max_rows`` rows are used. If they don't have both labels, the score is the same for every
    text: the share of label 1, or a half without any rows.
    """
    total, ones = samples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, total):
        return RuleEnsemble([], 0.0 if not total else 20.0 if ones else -20.0)
    share = min(1.0, max_rows / total)
    rows = samples.where(F.pmod("at", F.lit(1_000_000)) < int(share * 1_000_000)).select("features", F.col("label").cast("double"))
    rows = stored(rows.coalesce(8), "training").cache()
    forest = RandomForestClassifier(
        featuresCol="x", numTrees=N_TREES, maxDepth=DEPTH, minInstancesPerNode=5, subsamplingRate=0.7, featureSubsetStrategy="onethird", seed=7
    ).fit(rows.select("label", array_to_vector("features").alias("x")))
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode"), {}) for tree in forest.trees)))
    if not rules:
        rows.unpersist()
        return RuleEnsemble([], 0.0)
    held = F.array(*[F.when(_holds(limits, F.col("features")), 1.0).otherwise(0.0) for limits in rules])
    matrix = rows.select("label", array_to_vector(held).alias("x"))
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=LASSO, maxIter=40).fit(matrix)
    rows.unpersist()
    weights = [float(w) for w in lasso.coefficients]
    return RuleEnsemble([(limits, weight) for limits, weight in zip(rules, weights) if abs(weight) > 1e-6], float(lasso.intercept))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, ``held_out`` and ``score``, the chance that its quality label is 1.

    Only labels of documents that are not held out are learned from. NULL labels teach nothing, and a NULL
    text is scored as an empty one. ``held_out`` is an expression over doc_id; without an id it counts as true.
    """
    rows = docs.select("doc_id", text_statistics("text").alias("counts"))
    rows = stored(rows.select("doc_id", F.array(*ratios("counts").values()).alias("features")), "features")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    held_out = F.coalesce(held_out, F.lit(True))
    samples = rows.where(~held_out).join(known, "doc_id").withColumn("at", F.xxhash64("doc_id"))
    return rows.select("doc_id", held_out.alias("held_out"), fit(samples).score(F.col("features")).alias("score"))
