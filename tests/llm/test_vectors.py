from __future__ import annotations

import numpy as np
import pytest

from docweave.llm import jobs, vector_codes, whitening

ODD = [None, [], [1.0, None, 0.5, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0]]


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors, some of them repeated, and rows that can't be used."""
    source = np.random.default_rng(5)
    good = source.normal(size=(300, 4)) @ source.normal(size=(4, 4)) * 0.2 + 0.1
    good[250:] = good[0]
    return np.float32(good)


@pytest.fixture
def table(spark, documents, vectors):
    rows = [(i, [float(x) for x in v], i % 3 or None, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None, "x") for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string").repartition(3)


def test_whitened_components_match_a_local_decomposition(table, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 256)
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :3]
    rows = sorted(whitening.whiten(table, components=3).collect())
    assert [r["vec_id"] for r in rows] == list(range(n))
    assert [r["deviation"] for r in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    got = np.array([r["whitened"] for r in rows])
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got, signs * want, atol=1e-9)
    assert np.allclose(rows[0]["explained"], values[::-1][:3] / values.sum())
    assert {r["n"] for r in rows} == {n} and rows[0]["identity_error"] < 1e-9


def test_equal_vectors_have_no_components(table):
    rows = whitening.whiten(table.where("vec_id = 0 or vec_id >= 250")).collect()
    assert len(rows) == 51 and all(r["whitened"] == [] and r["deviation"] == 0 for r in rows)


def test_no_vectors(table):
    nothing = table.where("vec_id >= 1000")
    assert whitening.whiten(nothing).collect() == []
    assert vector_codes.encode(nothing, vector_codes.learn_codebooks(nothing)).collect() == []


@pytest.mark.parametrize("spread", [3, 40, 1000])
def test_tree_finds_the_first_of_the_nearest(spread):
    """Close points make many ties, and repeated points are always tied."""
    source = np.random.default_rng(spread)
    points = source.integers(-spread, spread, (64, 3))
    points[40:44] = points[3]
    queries = source.integers(-2 * spread, 2 * spread, (2000, 3))
    number, distance = vector_codes.Gnat(points).nearest(queries)
    every = vector_codes.squares(queries, points)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_tree_skips_branches(monkeypatch):
    points = np.random.default_rng(1).integers(-1000, 1000, (64, 2))
    tree, compared = vector_codes.Gnat(points), []
    squares = vector_codes.squares
    monkeypatch.setattr(vector_codes, "squares", lambda a, b: compared.append(len(a) * len(b)) or squares(a, b))
    tree.nearest(points + 1)
    assert sum(compared) < 64 * 64 / 2


def test_codes_match_plain_rounds(table, vectors):
    books = vector_codes.learn_codebooks(table, parts=2, size=8, rounds=2)
    x = np.floor(256 * vectors.astype(float)).astype(np.int64).reshape(-1, 2, 2)
    want = x[:8].transpose(1, 0, 2).copy()
    nearest = lambda part: vector_codes.squares(x[:, part], want[part])
    for _ in range(2):
        for part in range(2):
            owner = nearest(part).argmin(axis=1)
            for entry in set(owner.tolist()):
                members = x[owner == entry, part]
                want[part, entry] = members.sum(axis=0) // len(members)
    assert (books == want).all()
    rows = sorted(vector_codes.encode(table, books, carried=["label"]).collect(), key=lambda r: r["vec_id"])
    assert [list(r["code"]) for r in rows] == np.stack([nearest(p).argmin(axis=1) for p in range(2)], axis=1).tolist()
    assert [r["error"] for r in rows] == (nearest(0).min(axis=1) + nearest(1).min(axis=1)).tolist()
    assert [r["label"] for r in rows] == [i % 3 or None for i in range(len(rows))]


def test_errors_add_up_by_label(spark, sf0001):
    rows = jobs.compress_embeddings(spark, sf0001).collect()
    assert sum({r["label_error"] for r in rows}) == sum(r["error"] for r in rows)
    assert all(len(r["code"]) == 32 for r in rows)
