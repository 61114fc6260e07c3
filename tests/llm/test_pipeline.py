from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_keeps_documents_and_the_last_encodes_them(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.columns == ["doc_id", "token_ids", "decoded"]
    assert 0.5 * docs.count() < encoded.count() < docs.count()


def test_decisions_take_effect(spark, sf0001, tmp_path):
    """Documents made up for the test: junk, two copies, a benchmark item, a password, and clean ones."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    model = docs.where("lang = 'en' and length(text) between 2000 and 6000").orderBy("doc_id").first()
    words, source = [w for w in model["text"].split() if w.isalpha()], random.Random(1)
    clean = lambda: " ".join(source.sample(words, 200)) + "."
    copied, leaked, item = clean(), clean(), items.where("length(text) > 80").first()["text"]
    texts = {1: "$$# |<> " * 100, 2: copied, 3: copied, 4: f"{leaked}\n{item}", 5: clean() + " password = hunter2hunter2", 6: clean()}
    added = [(10**9 + i, text, model["lang"], model["source"], len(text)) for i, text in texts.items()]
    docs.unionByName(spark.createDataFrame(added, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).where(f"doc_id > {10**9}").collect()
    found = {row["doc_id"] - 10**9: bytes(row["decoded"]).decode() for row in encoded}
    assert sorted(found) == [2, 5, 6] and found[2] == copied and found[6] == texts[6]
    assert "hunter2" not in found[5] and found[5].endswith("[secret]")
