from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from docweave.llm import jobs, language_id


def test_held_out_languages_are_found(spark, sf001):
    found = jobs.identify_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def slow_grams(text: str) -> Counter:
    """N-grams of one to three letters. Whatever lies between words is one blank, and no gram is blank alone."""
    signs = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    while "  " in signs:
        signs = signs.replace("  ", " ")
    return Counter(signs[i : i + n] for n in (1, 2, 3) for i in range(len(signs) - n + 1) if signs[i : i + n].strip())


def test_distances_match_a_slow_comparison(documents):
    """A made-up language of each kind of letter, and texts that mix them. Ranks follow the counts, then the letters."""
    source = random.Random(6)
    write = lambda letters, n: " ".join("".join(source.choice(letters) for _ in range(source.randint(1, 6))) for _ in range(n))
    rows = [(i, write(letters, 40), lang) for i, (lang, letters) in enumerate([("a", "abcde"), ("b", "cdefgh"), ("c", "éèabñ")] * 5)]
    rows += [(100 + i, write("abcdefghé", source.randint(1, 30)), None) for i in range(60)]
    rank = lambda grams: [g for g, _ in sorted(grams.items(), key=lambda item: (-item[1], [0 if c == " " else ord(c) for c in item[0].rjust(3, "\x00")]))][: language_id.PROFILE]
    profiles = {lang: rank(sum((slow_grams(text) for _, text, own in rows if own == lang), Counter())) for lang in "abc"}
    places = {}
    for i, text, _ in rows:
        own = rank(slow_grams(text))
        places[i] = {lang: sum(abs(at - p.index(g)) if g in p else language_id.PROFILE for at, g in enumerate(own)) for lang, p in profiles.items()}
    found = {row.doc_id: row.lang_pred for row in language_id.languages(documents(rows), F.lit(False)).collect()}
    # Grams with equal counts may be ranked another way, which moves a distance by a few places.
    clear = [i for i, by in places.items() if sorted(by.values())[1] > 1.1 * min(by.values())]
    assert len(clear) > 40 and all(found[i] == min(places[i], key=places[i].get) for i in clear)


def test_texts_without_letters_are_undetermined(documents, odd_rows):
    docs = documents([*odd_rows, (20, "123 !?"), (21, "la plage et la mer", "fr"), (22, "the sea and the beach", "en")])
    found = {row.doc_id: row.lang_pred for row in language_id.languages(docs, F.lit(False)).collect()}
    assert [found[i] for i in (1, 2, 3, 20)] == ["und"] * 4 and (found[21], found[22]) == ("fr", "en")
    assert language_id.languages(documents([]), F.lit(False)).count() == 0
    assert {r.lang_pred for r in language_id.languages(documents([(1, "no language known")]), F.lit(False)).collect()} == {"und"}
