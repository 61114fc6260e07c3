"""Key checks and relationship statistics over the raw tables.

All of these aggregate before they join. A child table is first reduced to
one row per foreign-key value with its row count (a partial aggregate on each
map task, so a hot key ships one count per task), and only those per-key
counts meet the parent's keys. Joins therefore see unique keys on both sides,
and skew in the child never reaches a join task. The one exception is
``orphan_rows``, which must return child rows; it stores the orphan keys first
and broadcasts them if they are few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.documents import all_not_null, any_null, key_text
from docweave.model import ForeignKey, KeyModel, resolve_columns
from docweave.sources.collections import write_collection
from docweave.sqlfiles import load

# DuckDB statements of what these checks return on the order-entry schema.
FOREIGN_KEY_VALUES_SQL = load(__package__, "foreign_key_values.sql")
TABLE_ROW_COUNTS_SQL = load(__package__, "table_row_counts.sql")
KEY_VIOLATIONS_SQL = FOREIGN_KEY_VALUES_SQL + load(__package__, "key_violations.sql")
REPEATED_KEYS_SQL = load(__package__, "repeated_keys.sql")
ORPHAN_CHILD_ROWS_SQL = FOREIGN_KEY_VALUES_SQL + load(__package__, "orphan_child_rows.sql")
RELATIONSHIP_STATS_SQL = FOREIGN_KEY_VALUES_SQL + load(__package__, "relationship_stats.sql")
TOP_PARENTS_SQL = FOREIGN_KEY_VALUES_SQL + load(__package__, "top_parents.sql")
OVERSIZED_ARRAYS_SQL = FOREIGN_KEY_VALUES_SQL + load(__package__, "oversized_arrays.sql")

Tables = Mapping[str, DataFrame]

# Orphan key values that one broadcast may hold: some tens of megabytes.
BROADCAST_KEYS = 500_000


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def few(found: DataFrame) -> DataFrame:
    """A stored set of keys, broadcast if it is small; then the rows that it meets stay where they are."""
    return F.broadcast(found) if found.count() <= BROADCAST_KEYS else found


# Words of 64 bits in a bit map of keys, whatever the number of keys.
KEY_WORDS = 1 << 20


class KeySet:
    """A stored set of keys to look rows up in, so that rows which aren't among them stay where they are.

    Few keys are broadcast. Of many keys only a bit map of their hashes is: rows whose bit is not set have none of
    the keys, and only the others are joined with the keys themselves. The bit map is stored below ``path``.
    """

    def __init__(self, keys: DataFrame, path: str):
        self.keys = keys
        self.bits = None
        if keys.count() > BROADCAST_KEYS:
            word, bit = self._place([F.col(c) for c in keys.columns])
            self.bits = write_collection(keys.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits")), path)

    @staticmethod
    def _place(values: Sequence[Column]) -> tuple[Column, Column]:
        """Where a key's bit is: its word's number, and a word with only that bit."""
        value = F.xxhash64(*values)
        bit = F.pmod(F.shiftright(value, 32), F.lit(64)).cast("int")
        return F.pmod(value, F.lit(KEY_WORDS)), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)

    def _exact(self, rows: DataFrame, values: Sequence[Column], how: str) -> DataFrame:
        names = [f"__value_{i}" for i in range(len(values))]
        keys = self.keys.toDF(*names)
        found = rows.withColumns(dict(zip(names, values))).join(F.broadcast(keys) if self.bits is None else keys, names, how)
        return found.select(*rows.columns)

    def _marked(self, rows: DataFrame, values: Sequence[Column], marked: bool) -> DataFrame:
        word, bit = self._place(values)
        found = rows.withColumns({"__word": word, "__bit": bit}).join(F.broadcast(self.bits), "__word", "left")
        meets = F.coalesce(F.col("__bits").bitwiseAND(F.col("__bit")) != 0, F.lit(False))
        return found.where(meets if marked else ~meets).select(*rows.columns)

    def split(self, rows: DataFrame, values: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
        """Rows whose ``values`` may be a key, all that are one included, and the other rows. No row moves."""
        if self.bits is None:
            return self._exact(rows, values, "left_semi"), self._exact(rows, values, "left_anti")
        return self._marked(rows, values, True), self._marked(rows, values, False)

    def matching(self, rows: DataFrame, values: Sequence[Column]) -> DataFrame:
        """Rows whose ``values`` are one of the keys."""
        return self._exact(rows if self.bits is None else self._marked(rows, values, True), values, "left_semi")


def distinct_rows(rows: DataFrame, path: str) -> DataFrame:
    """The distinct rows of a stored DataFrame. Only hashes are shuffled, and whole rows that may have an equal."""
    value = F.xxhash64(*rows.columns)
    repeated = write_collection(rows.groupBy(value.alias("value")).count().where("count > 1").select("value"), f"{path}/repeated")
    alike, others = KeySet(repeated, f"{path}/repeated-near").split(rows, [value])
    return others.unionByName(alike.distinct())


def table_counts(tables: Tables) -> DataFrame:
    """Stored rows per table, repeats and invalid rows included, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return union_all(parts)


class Bound:
    """A key model bound to DataFrames, with column names resolved per table."""

    def __init__(self, tables: Tables, model: KeyModel):
        self.tables = {name.lower(): df for name, df in tables.items()}
        self.model = model

    def df(self, table: str) -> DataFrame:
        return self.tables[table]

    def pk(self, table: str) -> list[str]:
        return resolve_columns(self.tables[table], self.model.primary_keys[table].columns)

    def fk(self, fk: ForeignKey) -> tuple[list[str], list[str]]:
        return resolve_columns(self.tables[fk.table], fk.columns), resolve_columns(self.tables[fk.ref_table], fk.ref_columns)

    def fk_in_pk_order(self, fk: ForeignKey) -> list[str]:
        """The foreign key's child columns, ordered like the parent's primary key."""
        by_ref = dict(zip(fk.ref_columns, fk.columns))
        return resolve_columns(self.tables[fk.table], [by_ref[c] for c in self.model.primary_keys[fk.ref_table].columns])

    def keyed_tables(self) -> list[str]:
        return [table for table in sorted(self.model.primary_keys) if table in self.tables]

    def foreign_keys(self) -> list[ForeignKey]:
        return [fk for fk in self.model.foreign_keys if fk.table in self.tables and fk.ref_table in self.tables]

    def child_counts(self, fk: ForeignKey, with_nulls: bool = False) -> DataFrame:
        """One row per foreign-key value: ``k0..kn`` and ``children``.

        Values with a NULL part are dropped, or with ``with_nulls`` kept and
        flagged by ``has_null``; such values never equal a parent key.
        """
        cols, _ = self.fk(fk)
        df = self.df(fk.table)
        if not with_nulls:
            df = df.where(all_not_null(cols))
        aggs = [F.count(F.lit(1)).alias("children")]
        if with_nulls:
            aggs.append(F.first(any_null(cols)).alias("has_null"))
        return df.groupBy(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)]).agg(*aggs)

    def parent_counts(self, fk: ForeignKey) -> DataFrame:
        """One row per referenced key value of the parent: ``k0..kn`` and ``parents``."""
        _, cols = self.fk(fk)
        return self.df(fk.ref_table).groupBy(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)]).agg(
            F.count(F.lit(1)).alias("parents")
        )


def _keys(n: int) -> list[str]:
    return [f"k{i}" for i in range(n)]


def check_keys(tables: Tables, model: KeyModel) -> DataFrame:
    """One row per constraint: NULL key rows, repeated key values, orphan rows.

    Constraint and table names are reported as the catalog writes them.
    """
    bound = Bound(tables, model)
    parts = []
    for table, pk in sorted(model.primary_keys.items()):
        if table not in bound.tables:
            continue
        cols = bound.pk(table)
        per_key = bound.df(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.first(any_null(cols)).alias("has_null"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).alias("null_rows"),
                F.count(F.when(~F.col("has_null") & (F.col("n") >= 2), F.lit(1))).alias("duplicate_keys"),
            ).select(
                F.lit(pk.name).alias("constraint_name"),
                F.lit(pk.catalog_table or table).alias("table_name"),
                F.lit("PRIMARY KEY").alias("constraint_type"),
                "null_rows",
                "duplicate_keys",
                F.lit(0).cast("bigint").alias("orphan_rows"),
            )
        )
    for fk in bound.foreign_keys():
        keys = _keys(len(fk.columns))
        parents = bound.parent_counts(fk).select(*keys, F.lit(True).alias("found"))
        stats = (
            bound.child_counts(fk, with_nulls=True)
            .join(parents, keys, "left")
            .agg(
                F.coalesce(F.sum(F.when(F.col("has_null"), F.col("children"))), F.lit(0)).alias("null_rows"),
                F.coalesce(
                    F.sum(F.when(~F.col("has_null") & F.col("found").isNull(), F.col("children"))), F.lit(0)
                ).alias("orphan_rows"),
            )
        )
        parts.append(
            stats.select(
                F.lit(fk.name).alias("constraint_name"),
                F.lit(fk.catalog_table or fk.table).alias("table_name"),
                F.lit("FOREIGN KEY").alias("constraint_type"),
                "null_rows",
                F.lit(0).cast("bigint").alias("duplicate_keys"),
                "orphan_rows",
            )
        )
    out = union_all(parts)
    return out.withColumn(
        "violations",
        F.when(F.col("constraint_type") == "PRIMARY KEY", F.col("null_rows") + F.col("duplicate_keys")).otherwise(
            F.col("orphan_rows")
        ),
    ).select(
        "constraint_name",
        F.col("table_name").cast("string").alias("table_name"),
        "constraint_type",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
        F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def duplicate_keys(tables: Tables, model: KeyModel) -> DataFrame:
    """Key values held by two or more rows, with the number of distinct full rows.

    Repeated key values are found from the key columns alone; only the rows
    holding one of them, usually a small share, are then compared in full
    (NULLs compare equal when grouping).
    """
    bound = Bound(tables, model)
    parts = []
    for table in sorted(model.primary_keys):
        if table not in bound.tables:
            continue
        df = bound.df(table)
        cols = bound.pk(table)
        keyed = df.where(all_not_null(cols))
        repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(*cols)
        versions = keyed.join(repeated, cols, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(*cols).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        parts.append(
            per_key.select(
                F.lit(table).alias("table_name"),
                key_text(cols).alias("key_value"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("versions").cast("bigint").alias("versions"),
            )
        )
    return union_all(parts)


def orphan_rows(tables: Tables, model: KeyModel, path: str) -> DataFrame:
    """Each child row whose non-NULL foreign key matches no parent row.

    Orphan key values come from per-key counts and are written under ``path`` first. Child rows then meet
    them in one join. Up to BROADCAST_KEYS values are broadcast, so child rows don't move; with more, both
    sides are shuffled and adaptive execution splits skewed partitions.
    """
    bound = Bound(tables, model)
    orphans, rows = [], []
    for fk in bound.foreign_keys():
        cols, _ = bound.fk(fk)
        keys = _keys(len(cols))
        name, text = F.lit(fk.name).alias("constraint_name"), lambda names: F.array(*[F.col(c).cast("string") for c in names]).alias("key")
        unmatched = bound.child_counts(fk).join(bound.parent_counts(fk).select(*keys), keys, "left_anti")
        orphans.append(unmatched.select(name, text(keys)))
        child_pk = bound.pk(fk.table) if fk.table in model.primary_keys else cols
        rows.append(
            bound.df(fk.table)
            .where(all_not_null(cols))
            .select(name, text(cols), key_text(child_pk, null_as_empty=True).alias("child_key"), key_text(cols).alias("parent_key"))
        )
    found = write_collection(union_all(orphans), path)
    joined = union_all(rows).join(few(found), ["constraint_name", "key"], "left_semi")
    return joined.select("constraint_name", "child_key", "parent_key")


def relationship_profile(tables: Tables, model: KeyModel) -> DataFrame:
    """Per foreign key: parent rows, childless parents, matched/orphan/NULL children, largest fan-out."""
    bound = Bound(tables, model)
    parts = []
    for fk in bound.foreign_keys():
        keys = _keys(len(fk.columns))
        both = bound.parent_counts(fk).join(bound.child_counts(fk, with_nulls=True), keys, "full_outer")
        has_parent = F.col("parents").isNotNull()
        stats = both.agg(
            F.coalesce(F.sum("parents"), F.lit(0)).alias("parent_rows"),
            F.coalesce(F.sum(F.when(F.col("children").isNull(), F.col("parents"))), F.lit(0)).alias("childless_parents"),
            F.coalesce(F.sum(F.when(has_parent, F.col("children"))), F.lit(0)).alias("matched_children"),
            F.coalesce(F.sum(F.when(~has_parent & ~F.col("has_null"), F.col("children"))), F.lit(0)).alias("orphan_children"),
            F.coalesce(F.sum(F.when(~has_parent & F.col("has_null"), F.col("children"))), F.lit(0)).alias("null_children"),
            F.coalesce(F.max(F.when(has_parent, F.col("children"))), F.lit(0)).alias("max_fanout"),
        )
        parts.append(
            stats.select(
                F.lit(fk.name).alias("constraint_name"),
                *[
                    F.col(c).cast("bigint").alias(c)
                    for c in ("parent_rows", "childless_parents", "matched_children", "orphan_children", "null_children", "max_fanout")
                ],
            )
        )
    return union_all(parts)


def hot_parents(tables: Tables, model: KeyModel, top: int = 10) -> DataFrame:
    """Per foreign key, the ``top`` existing parent keys with the most child rows."""
    bound = Bound(tables, model)
    parts = []
    for fk in bound.foreign_keys():
        keys = _keys(len(fk.columns))
        counts = bound.child_counts(fk).join(bound.parent_counts(fk).select(*keys), keys, "left_semi")
        order = [F.col("children").desc()] + [F.col(k).asc() for k in keys]
        best = counts.orderBy(*order).limit(top)
        # The window ranks at most ``top`` rows, already reduced by the limit.
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        parts.append(
            ranked.select(
                F.lit(fk.name).alias("constraint_name"),
                F.col("rank").cast("int").alias("rank"),
                key_text(keys).alias("parent_key"),
                F.col("children").cast("bigint").alias("children"),
            )
        )
    return union_all(parts)


def child_lengths(bound: Bound, fk: ForeignKey) -> DataFrame:
    """Every stored parent row with its number of matching child rows."""
    _, ref_cols = bound.fk(fk)
    keys = _keys(len(ref_cols))
    parent = bound.df(fk.ref_table).select(*[F.col(c).alias(k) for c, k in zip(ref_cols, keys)])
    return parent.join(bound.child_counts(fk), keys, "left").select(
        *keys, F.coalesce(F.col("children"), F.lit(0)).alias("length")
    )


def fanout_quantiles(tables: Tables, model: KeyModel, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of child-array lengths over parent rows; exact maximum.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the rows.
    """
    bound = Bound(tables, model)
    parts = []
    for fk in bound.foreign_keys():
        q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
        stats = child_lengths(bound, fk).agg(q.alias("q"), F.max("length").alias("max_len"))
        parts.append(
            stats.select(
                F.lit(fk.name).alias("constraint_name"),
                F.col("q")[0].cast("bigint").alias("p50"),
                F.col("q")[1].cast("bigint").alias("p90"),
                F.col("q")[2].cast("bigint").alias("p99"),
                F.col("max_len").cast("bigint").alias("max_len"),
            )
        )
    return union_all(parts)


def array_length_guard(tables: Tables, model: KeyModel, max_len: int = 1_000) -> DataFrame:
    """Stored parent rows whose child key array would be longer than ``max_len``."""
    bound = Bound(tables, model)
    parts = []
    for fk in bound.foreign_keys():
        keys = _keys(len(fk.columns))
        long_keys = bound.child_counts(fk).where(F.col("children") > max_len)
        _, ref_cols = bound.fk(fk)
        parent = bound.df(fk.ref_table).select(*[F.col(c).alias(k) for c, k in zip(ref_cols, keys)])
        parts.append(
            parent.join(long_keys, keys, "inner").select(
                F.lit(fk.name).alias("constraint_name"),
                key_text(keys).alias("parent_key"),
                F.col("children").cast("bigint").alias("length"),
            )
        )
    return union_all(parts)


def approx_key_cardinality(tables: Tables, model: KeyModel, rsd: float = 0.01) -> DataFrame:
    """Exact stored rows and a HyperLogLog++ estimate of distinct non-NULL keys, per table."""
    bound = Bound(tables, model)
    parts = []
    for table in sorted(model.primary_keys):
        if table not in bound.tables:
            continue
        cols = bound.pk(table)
        key = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
        stats = bound.df(table).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct(F.when(all_not_null(cols), key), rsd).alias("approx"),
        )
        parts.append(
            stats.select(
                F.lit(table).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.least(F.col("approx"), F.col("row_count")).cast("double").alias("approx_keys"),
            )
        )
    return union_all(parts)


def approx_hot_keys(tables: Tables, model: KeyModel, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Foreign-key values holding more than ``share`` of the non-NULL child rows.

    One scan per foreign key with a mergeable frequent-items sketch
    (``approx_top_k``), which tracks ``tracked`` values; its count error is at
    most a few rows per ``tracked`` rows, far below the 10% of ``share``
    allowed. Values estimated above 0.95 of the threshold are reported, which
    includes every hot value and only values above 0.9 of it.
    """
    bound = Bound(tables, model)
    k = int(1 / share) + 1
    parts = []
    for fk in bound.foreign_keys():
        cols, _ = bound.fk(fk)
        value = key_text(cols)
        sketch = bound.df(fk.table).where(all_not_null(cols)).select(value.alias("__value")).agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(f"approx_top_k(__value, {k}, {tracked})").alias("top"),
        )
        items = sketch.select("n", F.explode("top").alias("t")).select(
            "n", F.col("t")["item"].alias("key_value"), F.col("t")["count"].alias("c")
        )
        parts.append(
            items.where(F.col("c") > 0.95 * share * F.col("n")).select(
                F.lit(fk.name).alias("constraint_name"),
                F.col("key_value").cast("string").alias("key_value"),
                (F.col("c") / F.col("n")).cast("double").alias("share"),
            )
        )
    return union_all(parts)
