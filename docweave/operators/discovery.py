"""Finding keys that nobody declared.

``foreign_keys`` builds one index over all integer columns: each value with the
set of columns that hold it, as bits. Every distinct value is shuffled once, and
values with the same set are counted together, so what is left to compare is a
small table of sets instead of a join for each pair of columns.

``primary_keys`` searches for minimal sets of columns that tell rows apart, from
single columns upwards. A sketch rules out sets that are far from unique; exact
counts decide on the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.operators.keys import union_all

BITS = 63
MIN_SHARE = 0.99
# The sketch's relative standard error; sets are ruled out at six times that.
SKETCH_ERROR = 0.02


def _bit_set(at: int, words: int) -> list[int]:
    """Column number ``at`` as a bit in one of ``words`` numbers."""
    return [1 << at % BITS if at // BITS == word else 0 for word in range(words)]


def foreign_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """For each integer column and each table's one-column key in ``keys``: how many of its values the key has.

    One row per pair, without a key beside itself: ``table_name, column_name, ref_table_name, ref_column_name,
    distinct_values, matched_values``. Counts are exact; NULLs and repeats don't count.
    """
    columns = [(table, f.name) for table, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
    at = {(table.lower(), column.lower()): i for i, (table, column) in enumerate(columns)}
    words = len(columns) // BITS + 1
    masks = [f"m{word}" for word in range(words)]
    held = []
    for table, df in tables.items():
        own = [c for t, c in columns if t == table]
        if own:
            entry = lambda c: F.struct(F.col(c).alias("value"), *[F.lit(bit).cast("long").alias(m) for m, bit in zip(masks, _bit_set(at[table.lower(), c.lower()], words))])
            held.append(df.select(F.inline(F.array(*[entry(c) for c in own]))).where("value is not null"))
    sets = union_all(held).groupBy("value").agg(*[F.bit_or(m).alias(m) for m in masks]).groupBy(*masks).agg(F.count("*").alias("n"))

    has = lambda i: F.getbit(masks[i // BITS], F.lit(i % BITS)) == 1
    pair = lambda column, key: F.struct(
        F.lit(column[0].lower()).alias("table_name"),
        F.lit(column[1].lower()).alias("column_name"),
        F.lit(key[0]).alias("ref_table_name"),
        F.lit(key[1]).alias("ref_column_name"),
        F.when(has(at[column[0].lower(), column[1].lower()]), F.col("n")).otherwise(0).alias("distinct_values"),
        F.when(has(at[column[0].lower(), column[1].lower()]) & has(at[key]), F.col("n")).otherwise(0).alias("matched_values"),
    )
    targets = [(table.lower(), column.lower()) for table, column in keys.items()]
    pairs = [pair(column, key) for column in columns for key in targets if (column[0].lower(), column[1].lower()) != key]
    # A set without values gives every pair a row, even if all tables are empty.
    nothing = sets.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(m) for m in masks], F.lit(0).cast("long").alias("n"))
    found = sets.unionByName(nothing).select(F.inline(F.array(*pairs)))
    names = ["table_name", "column_name", "ref_table_name", "ref_column_name"]
    return found.groupBy(names).agg(F.sum("distinct_values").alias("distinct_values"), F.sum("matched_values").alias("matched_values"))


def _in_one_pass(df: DataFrame, sets: Sequence[tuple[str, ...]], measure: Callable[[tuple[str, ...]], Column]) -> list[int]:
    return list(df.agg(*[measure(c).alias(str(i)) for i, c in enumerate(sets)]).first()) if sets else []


def primary_keys(rows: DataFrame, min_share: float = MIN_SHARE) -> tuple[int, dict[tuple[str, ...], int]]:
    """The number of distinct rows, and each likely key, sorted by name, with the number of its distinct values.

    A key consists of integer and text columns without NULLs. A set of these is a likely key if its distinct
    values number at least ``min_share`` of the distinct rows and no smaller likely key is part of it.
    """
    total = rows.distinct().count()
    names = [(f.name,) for f in rows.schema.fields if isinstance(f.dataType, (T.LongType, T.StringType))]
    nulls = _in_one_pass(rows, names, lambda c: F.count_if(F.col(c[0]).isNull()))
    columns = sorted(c for (c,), n in zip(names, nulls) if not n)
    needed, margin = min_share * total, 1 + 6 * SKETCH_ERROR
    found: dict[tuple[str, ...], int] = {}
    # What a set's distinct values can number at most. Two parts of a set have no more values than their product.
    most: dict[tuple[str, ...], float] = {}
    for size in range(1, len(columns) + 1 if total else 0):
        level = [c for c in combinations(columns, size) if not any(set(key) <= set(c) for key in found)]
        for c in level:
            most[c] = min((most[c[:i] + c[i + 1 :]] * most[c[i : i + 1]] for i in range(size)), default=inf) if size > 1 else inf
        open_sets = [c for c in level if most[c] >= needed]
        for c, estimate in zip(open_sets, _in_one_pass(rows, open_sets, lambda c: F.approx_count_distinct(F.struct(*c), SKETCH_ERROR))):
            most[c] = min(most[c], estimate * margin)
            if most[c] >= needed and (exact := rows.select(*c).distinct().count()) >= needed:
                found[c] = exact
    return total, found
