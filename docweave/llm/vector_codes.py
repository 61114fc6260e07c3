"""Compressing vectors to codes: each part of a vector becomes the number of its nearest codebook entry.

The entries of a codebook lie in a geometric near-neighbour access tree (GNAT).
A node has a few entries as split points, and every other entry hangs below the
nearest of them. For each split point and each branch the node knows the range
of distances between them. A query's distance to a split point then rules out
every branch that could only hold entries farther away than the best one found.
Ranges are rounded outwards and branches are only dropped if strictly farther, so
equally near entries are all compared, by exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.vectors import entries, usable

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
BRANCHES = 8
# Far above the rounding error of a square root or a sum of two.
SLACK = 1e-12
# Squared distances of parts, times the number of entries, must fit into 64 bits.
LARGEST = 2**26


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between every row of ``a`` and every row of ``b``."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


@dataclass
class Node:
    """Split points by number. ``low`` and ``high`` bound the distance of split point i to anything in branch j."""

    splits: np.ndarray
    branches: Sequence[Node | None] = ()
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _spread(points: np.ndarray, count: int) -> list[int]:
    """Positions of points that lie far from each other: each next one is the farthest from those before."""
    chosen = [0]
    nearest = squares(points, points[:1])[:, 0]
    while len(chosen) < count:
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(points, points[chosen[-1:]])[:, 0])
    return chosen


class Gnat:
    """A search tree over the rows of ``points``, whole numbers."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray) -> Node | None:
        if len(members) <= BRANCHES:
            return Node(members) if len(members) else None
        at = _spread(self.points[members], BRANCHES)
        splits, rest = members[at], np.delete(members, at)
        owner = squares(self.points[rest], self.points[splits]).argmin(axis=1)
        low, high = np.zeros((BRANCHES, BRANCHES)), np.zeros((BRANCHES, BRANCHES))
        branches = []
        for j in range(BRANCHES):
            below = rest[owner == j]
            branches.append(self._build(below))
            if len(below):
                distance = np.sqrt(squares(self.points[splits], self.points[below]))
                low[:, j], high[:, j] = distance.min(axis=1) * (1 - SLACK), distance.max(axis=1) * (1 + SLACK)
        return Node(splits, branches, low, high)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query its nearest point, of equally near ones the first, and the squared distance."""
        # A distance and a number in one value, so that the least value is the answer.
        best = np.full(len(queries), np.iinfo(np.int64).max)
        n = len(self.points)

        def visit(node: Node, rows: np.ndarray) -> None:
            found = squares(queries[rows], self.points[node.splits])
            best[rows] = np.minimum(best[rows], (found * n + node.splits).min(axis=1))
            distance = np.sqrt(found) if node.branches else None
            for j, branch in enumerate(node.branches):
                if branch is None:
                    continue
                radius = np.sqrt(best[rows] // n)[:, None] * (1 + SLACK)
                too_near = distance * (1 + SLACK) + radius < node.low[:, j]
                too_far = distance * (1 - SLACK) - radius > node.high[:, j]
                open_rows = ~(too_near | too_far).any(axis=1)
                if open_rows.any():
                    visit(branch, rows[open_rows])

        if len(queries):
            visit(self.root, np.arange(len(queries)))
        return best % n, best // n


def whole_numbers(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as whole numbers, cut into equal parts: (vector, part, position)."""
    x = np.floor(SCALE * entries(column))
    if x.shape[1] % parts:
        raise ValueError(f"vectors of {x.shape[1]} entries can't be cut into {parts} equal parts")
    if len(x) and np.abs(x).max() > LARGEST:
        raise OverflowError(f"entries must lie between {-LARGEST / SCALE:.0f} and {LARGEST / SCALE:.0f}")
    return x.astype(np.int64).reshape(len(x), parts, -1)


def _assign(vectors: np.ndarray, trees: Sequence[Gnat]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, both (vector, part)."""
    found = [tree.nearest(vectors[:, part]) for part, tree in enumerate(trees)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _improved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the middle of the parts nearest to it, rounded down. Unused entries stay.

    Tasks add up their parts first, so what is shuffled and what reaches the driver is as large as the codebooks.
    """
    parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in codebooks]
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), parts) if batch.num_rows else np.zeros((0, parts, width), np.int64)
            numbers, _ = _assign(vectors, trees)
            for part in range(parts):
                np.add.at(total[part], numbers[:, part], np.pad(vectors[:, part], ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({"totals": pa.array([total.ravel()], pa.list_(pa.int64()))})

    sums = rows.select("vector").mapInArrow(add, "totals array<long>").select(F.posexplode("totals").alias("at", "x"))
    found = sums.groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    total = np.array([row["x"] for row in found], np.int64).reshape(parts, size, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)


def _usable(rows: DataFrame, row_id: str, vector: str, *carried: str) -> DataFrame:
    return rows.where(usable(vector)).select(F.col(row_id).alias("id"), F.col(vector).alias("vector"), *carried)


def learn_codebooks(
    rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray | None:
    """One codebook per part, (part, entry, position), learned from all usable vectors; None if there are none.

    They start as the parts of the ``size`` vectors with the smallest ids. Fewer vectors give fewer entries.
    """
    rows = _usable(rows, row_id, vector)
    first = rows.orderBy("id", "vector").limit(size).select("vector").toArrow().combine_chunks()
    if not first.num_rows:
        return None
    codebooks = whole_numbers(first.column("vector").combine_chunks(), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _improved(rows, codebooks)
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray | None, row_id: str = "vec_id", vector: str = "embedding", carried: Sequence[str] = ()) -> DataFrame:
    """One row per usable vector: its id, the ``carried`` columns, ``code`` with one byte for each part, and ``error``.

    ``error`` is the squared distance between the vector and what its code stands for. Missing and empty vectors
    and those with missing or infinite entries are left out; repeated rows each get a row.
    """
    schema = T.StructType(
        [rows.schema[row_id], *[rows.schema[c] for c in carried], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    )
    if codebooks is None:
        return rows.sparkSession.createDataFrame([], schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in codebooks]
        for batch in batches:
            if batch.num_rows:
                numbers, distances = _assign(whole_numbers(batch.column("vector"), len(codebooks)), trees)
                code = [row.tobytes() for row in numbers.astype(np.uint8)]
                columns = [batch.column(0), *batch.columns[2:], pa.array(code, pa.binary()), pa.array(distances.sum(axis=1), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return _usable(rows, row_id, vector, *carried).mapInArrow(write, schema)
