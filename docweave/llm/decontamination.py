"""Benchmark passages in training texts, by greedy string tiling.

Documents and benchmark items are compared as word sequences. Seeds are runs of
MIN_MATCH words that both have, found by joining running Karp-Rabin hashes of
both tables. For each document and item with a common seed the longest common
run is marked as a tile, then the longest among the words still unmarked, and so
on. The share of the item's words under tiles decides, so passages in another
order, or split by other text, count too.

Nearly all seeds of the documents are in no item. A bit map of the items' seeds
drops them before the join; its size is fixed, so any benchmark will do.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.scratch import stored

MIN_MATCH = 5
MIN_COVERAGE = 0.5
BASE = np.uint64(0x9E3779B97F4A7C15)
# Words hashed at once, so that a very long text needs little memory.
SLICE_WORDS = 100_000
# The bit map has 2**27 bits, 16 MB. With over 50 million seeds it drops less, but never a seed of an item.
MAP_BITS = 27
# A seed with over a thousandth of all rows, of which there are under a thousand, is dealt over this many tasks.
SHARES = 64
# Case and ASCII punctuation don't count.
PLAIN = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()})


def words_of(text: str) -> list[str]:
    return text.lower().translate(PLAIN).split()


def _running_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` numbers."""
    hashes = np.zeros(max(0, len(numbers) - width + 1), np.uint64)
    for i in range(width):
        hashes = hashes * BASE + numbers[i : i + len(hashes)]
    return hashes


def _seeds(words: list[str], widths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all windows of each width, in slices: the first window's place, and the hashes in order."""
    for start in range(0, len(words), SLICE_WORDS):
        part = words[start : start + SLICE_WORDS + max(widths) - 1]
        numbers = np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(part))
        for width in widths:
            yield start, _running_hashes(numbers, width)[:SLICE_WORDS]


def _seed_rows(batch: pa.RecordBatch, found: list[tuple[int, int, np.ndarray, np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """A row for each seed of a text, with all its places. ``found`` has texts' row numbers, word counts, seeds and places."""
    rows, sizes, seeds, offsets, places, n = [], [], [], [], [], 0
    for row, n_words, hashes, at in found:
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        rows.append(np.full(len(distinct), row))
        sizes.append(np.full(len(distinct), n_words))
        seeds.append(distinct)
        offsets.append(first + n)
        places.append(at[order])
        n += len(at)
    joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
    taken = batch.select([0, 1]).take(pa.array(joined(rows, np.int64)))
    lists = pa.ListArray.from_arrays(pa.array(np.append(joined(offsets, np.int32), np.int32(n))), pa.array(joined(places, np.int32)))
    return pa.RecordBatch.from_arrays([*taken.columns, pa.array(joined(sizes, np.int64)), pa.array(joined(seeds, np.uint64).view(np.int64)), lists], names)


def _seed_schema(texts: DataFrame, places: str) -> T.StructType:
    more = T.StructType().add("n_words", "long").add("seed", "long").add(places, T.ArrayType(T.IntegerType()))
    return T.StructType([*texts.schema.fields[:2], *more.fields])


def _item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """All seeds of each item. An item shorter than a seed is one seed: it matches as a whole."""
    schema = _seed_schema(items, "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(2).to_pylist()):
                words = words_of(text or "")
                for start, hashes in _seeds(words, [min(min_match, len(words))]):
                    found.append((row, len(words), hashes, start + np.arange(len(hashes))))
            yield _seed_rows(batch, found, schema.names)

    return items.mapInArrow(run, schema)


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of the first MAP_BITS bits of a seed, set if any seed begins so."""
    bit = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    one = F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(F.lit(7)).cast("int"))
    found = seeds.groupBy(F.shiftright(bit, 3).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _shared_seeds(docs: DataFrame, seeds: DataFrame, min_match: int) -> DataFrame:
    """The documents' seeds that the items may have too."""
    schema = _seed_schema(docs, "at")
    widths = [row[0] for row in seeds.select(F.least("n_words", F.lit(min_match)).cast("int")).distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(_bit_map(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(2)):
                words = words_of(text.as_py() or "") if widths else []
                for start, hashes in _seeds(words, widths):
                    first = hashes >> np.uint64(64 - MAP_BITS)
                    known = np.flatnonzero(bits[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8) & 1)
                    if len(known):
                        found.append((row, len(words), hashes[known], start + known))
            yield _seed_rows(batch, found, schema.names)

    return docs.mapInArrow(run, schema)


def greedy_tiles(seeds: set[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Tiles (start in a, start in b, length) from all places where a and b share ``width`` words.

    Runs of seeds along a diagonal are common passages. The longest unmarked one is taken first; on a tie the
    earliest in a, then in b. What a tile leaves of other runs is tried again if it is still long enough.
    """
    runs = []
    for a, b in seeds:
        if (a - 1, b - 1) not in seeds:
            n = 1
            while (a + n, b + n) in seeds:
                n += 1
            runs.append((-(n + width - 1), a, b))
    heapq.heapify(runs)
    used_a: set[int] = set()
    used_b: set[int] = set()
    tiles = []
    while runs:
        length, a, b = heapq.heappop(runs)
        free = [a + i not in used_a and b + i not in used_b for i in range(-length)]
        if all(free):
            tiles.append((a, b, -length))
            used_a.update(range(a, a - length))
            used_b.update(range(b, b - length))
            continue
        start = None
        for i, ok in enumerate([*free, False]):
            if ok and start is None:
                start = i
            elif not ok and start is not None:
                if i - start >= width:
                    heapq.heappush(runs, (start - i, a + start, b + start))
                start = None
    return sorted(tiles)


@F.arrow_udf(T.LongType())
def _covered(widths: pa.Array, shared: pa.Array) -> pa.Array:
    """Words under tiles, from the places of all seeds that a document and an item share."""
    covered = []
    for width, found in zip(widths, shared):
        seeds = {(a, b) for seed in found.as_py() for a in seed["at"] for b in seed["places"]}
        covered.append(sum(length for _, _, length in greedy_tiles(seeds, width.as_py())))
    return pa.array(covered, pa.int64())


def _join_seeds(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of both sides with one seed. Rows of very frequent seeds are dealt over several tasks."""
    often = left.groupBy("seed").count().where(F.col("count") > left.count() / 1000).select("seed", F.lit(SHARES).alias("shares"))
    often = F.broadcast(stored(often, "frequent-seeds"))
    shares = F.coalesce("shares", F.lit(1))
    dealt = left.join(often, "seed", "left").withColumn("share", F.pmod("doc", shares).cast("int")).drop("shares")
    copied = right.join(often, "seed", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    return dealt.join(copied, ["seed", "share"])


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, min_match: int = MIN_MATCH) -> DataFrame:
    """One row per document and benchmark item that it gives away: doc_id, item_id, ``coverage`` and ``n_words``.

    ``coverage`` is the share of the item's words under tiles of at least ``min_match`` words, and ``n_words`` their
    number. NULL and empty texts match nothing. Repeated documents, and repeated items, each have their own rows.
    """
    # Rows are numbered, since ids may repeat; the numbers are written before they are used, so that they stay.
    number = F.monotonically_increasing_id()
    items = stored(_item_seeds(benchmark.select(number.alias("item"), "item_id", "text"), min_match), "item-seeds")
    found = stored(_shared_seeds(docs.select(number.alias("doc"), "doc_id", "text"), items, min_match).drop("n_words"), "shared-seeds")
    pairs = _join_seeds(found, items).groupBy("doc", "item").agg(
        F.first("doc_id").alias("doc_id"), F.first("item_id").alias("item_id"), F.first("n_words").alias("size"), F.collect_list(F.struct("at", "places")).alias("shared")
    )
    tiled = pairs.withColumn("n_words", _covered(F.least("size", F.lit(min_match)), "shared"))
    return tiled.select("doc_id", "item_id", (F.col("n_words") / F.col("size")).alias("coverage"), "n_words").where(F.col("coverage") >= min_coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that give no benchmark item away, with all their columns. Rows without a doc_id are judged too."""
    # Only the ids of contaminated documents are joined; a row without an id is told by its text's hash.
    mark = F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.concat(F.lit("text "), F.sha2("text", 256)), F.lit("none"))
    marked = docs.select(mark.alias("doc_id"), "text")
    leaks = stored(contaminated(marked, benchmark).select("doc_id").distinct(), "leaks").toDF("__leaking")
    return docs.join(leaks, mark == F.col("__leaking"), "left_anti")
