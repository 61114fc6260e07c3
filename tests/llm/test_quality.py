from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from docweave.llm import jobs, quality_classifier, quality_rules
from docweave.llm.text_statistics import count_text


def slow_counts(text: str) -> tuple[int, ...]:
    """The first five statistics, counted step by step."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts_match_a_slow_count():
    source = random.Random(3)
    for _ in range(300):
        text = "".join(source.choice("ab \n\t\r#é\x1f|") for _ in range(source.randint(0, 60)))
        assert count_text(text.encode())[:5] == slow_counts(text)


def made_up(source: random.Random, n: int, end: str = "") -> str:
    return " ".join("".join(source.choice("aeiourstln") for _ in range(source.randint(2, 8))) + end for _ in range(n))


def test_outliers_of_a_group_go_and_others_stay(documents, odd_rows):
    source = random.Random(5)
    good = [(i, made_up(source, 80), "en" if i % 2 else None, "web") for i in range(400)]
    bad = [(1000 + i, made_up(source, 80, "$$#"), "en", "web") for i in range(20)]
    docs = documents(good + bad + [(2000 + i, text) for i, (_, text) in enumerate(odd_rows)])
    kept = {row.doc_id for row in quality_rules.quality_verdicts(docs).where("kept").collect()}
    assert len(kept & set(range(400))) >= 398 and not kept & set(range(1000, 1020))
    assert not kept & {2000, 2001, 2002, 2003, 2005}
    passed = quality_rules.drop_low_quality(docs.withColumnRenamed("n_chars", "counts"))
    assert passed.columns == ["doc_id", "text", "lang", "source", "counts"]
    assert {row.doc_id for row in passed.collect()} == kept


def test_empty_tables_are_judged(documents):
    assert quality_rules.quality_verdicts(documents([])).count() == 0


def test_held_out_labels_are_predicted(spark, sf001):
    scores = jobs.score_quality(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    right, ones = scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality")).first()
    assert right > max(0.9, ones)


def test_scores_without_labels_are_even(documents, odd_rows, spark):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(documents(odd_rows), labels, F.lit(False)).collect()
    assert len(scores) == len(odd_rows) and {row.score for row in scores} == {0.5}


def test_every_group_has_its_own_estimate(spark, documents):
    """Two sources of one language, one small: each centre lies near its own documents, the small one's also near the language's."""
    source = np.random.default_rng(2)
    v = lambda middle, n: (source.normal(size=(n, quality_rules.P)) * 0.3 + middle).tolist()
    rows = [("en", "a", x) for x in v(0, 2000)] + [("en", "b", x) for x in v(2, 100)] + [(None, None, x) for x in v(5, 2)]
    table = spark.createDataFrame(rows, "lang string, source string, v array<double>").repartition(3)
    centres = {(row.lang, row.source): np.mean(row.centre) for row in quality_rules.fit(table).collect()}
    assert set(centres) == {("en", "a"), ("en", "b"), (None, None)}
    assert abs(centres["en", "a"]) < 0.1 and 0.3 < centres["en", "b"] < 1.7 and 0 < centres[None, None] < 1


def test_the_core_is_as_tight_as_an_exhaustive_search(spark, documents):
    """A third of a small group lies elsewhere. Of all halves by distance from any point, none has a smaller determinant."""
    source = np.random.default_rng(4)
    x = source.normal(size=(300, quality_rules.P)) + np.where(np.arange(300) % 5 == 0, 8, 0)[:, None]
    table = spark.createDataFrame([("en", "a", v.tolist()) for v in x], "lang string, source string, v array<double>")
    each = table.select("v", F.inline(quality_rules._levels())).where("level = 2")
    found = quality_rules._tightest(each).first()
    core = int(quality_rules.CORE * len(x))

    def settled(rows):
        while True:
            cov = np.cov(x[rows].T, bias=True)
            away = x - x[rows].mean(axis=0)
            new = np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away))[:core]
            if set(new) == set(rows):
                return np.linalg.slogdet(cov)[1]
            rows = new

    least = min(settled(source.choice(300, 20, replace=False)) for _ in range(200))
    assert found["size"] < least + 0.15
