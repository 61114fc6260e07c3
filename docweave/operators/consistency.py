"""Sets of rows whose foreign keys all hold.

Every foreign-key value is one *link* from a child key to a parent key. Keys are
written as text beside their table's name, so one DataFrame holds the links of a
whole schema and each step is one join, however many foreign keys there are.
``spread`` follows links from a set of keys until nothing new turns up. Each
round starts from the keys found in the round before, so its joins are as small
as what is left to follow, and stores what it finds: a lost executor costs only
running tasks.

``consistent_rows`` spreads from what is missing, ``related_keys`` from the rows
that someone wants.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.documents import all_not_null, key_text
from docweave.model import KeyModel
from docweave.operators.keys import Bound, KeySet, union_all
from docweave.sources.collections import new_version, write_collection

KEY = ["table_name", "row_key"]
CHILD, PARENT = ["child_table", "child_key"], ["parent_table", "parent_key"]
CONFLICT, REFERENCE = "conflict", "reference"


def row_key(bound: Bound, table: str) -> Column:
    return key_text(bound.pk(table), null_as_empty=True)


def _keys(bound: Bound) -> DataFrame:
    """The key of every stored row, repeats included."""
    return union_all([bound.df(t).select(F.lit(t).alias("table_name"), row_key(bound, t).alias("row_key")) for t in bound.keyed_tables()])


def links(bound: Bound) -> DataFrame:
    """``child_table, child_key, parent_table, parent_key`` for every foreign key of every row that has no NULL part."""
    parts = []
    for fk in bound.foreign_keys():
        if fk.table not in bound.model.primary_keys:
            continue
        columns, parent = bound.fk_in_pk_order(fk), bound.df(fk.ref_table)
        # Written as the parent's type, so that equal values are equal texts.
        values = [F.col(c).cast(parent.schema[p].dataType) for c, p in zip(columns, bound.pk(fk.ref_table))]
        parts.append(
            bound.df(fk.table)
            .where(all_not_null(columns))
            .select(
                F.lit(fk.table).alias("child_table"),
                row_key(bound, fk.table).alias("child_key"),
                F.lit(fk.ref_table).alias("parent_table"),
                key_text(values).alias("parent_key"),
            )
        )
    return union_all(parts)


def spread(links: DataFrame, start: DataFrame, source: list[str], target: list[str], path: str) -> DataFrame:
    """``table_name, row_key, round``: the keys of ``start`` (round 0) and all that links lead to from them.

    Links are followed from their ``source`` columns to their ``target`` columns. Cycles end by themselves, since
    a key is only followed once.
    """
    spark = links.sparkSession
    start.select(KEY).distinct().write.parquet(f"{path}/round=0")
    last = 0
    while True:
        latest = spark.read.parquet(f"{path}/round={last}")
        # Only links from tables that have new keys are read.
        tables = [row[0] for row in latest.select("table_name").distinct().collect()]
        if not tables:
            return spark.read.parquet(path)
        near = KeySet(latest, f"{path}-near")
        reached = near.matching(links.where(F.col(source[0]).isin(tables)), [F.col(c) for c in source]).select(*target).toDF(*KEY)
        found = spark.read.parquet(path).select(KEY)
        reached.distinct().join(found, KEY, "left_anti").write.parquet(f"{path}/round={last + 1}")
        last += 1


@dataclass
class Settled:
    """What a consistent load does with each row. ``aside`` holds keys (``table_name, row_key``) with a reason.

    ``touched`` has these keys and all that several rows share. Rows with other keys load as they are and don't move.
    """

    bound: Bound
    touched: KeySet
    aside: DataFrame

    def _split(self, table: str) -> tuple[DataFrame, DataFrame]:
        rows = self.bound.df(table).withColumn("__key", row_key(self.bound, table))
        return self.touched.split(rows, [F.lit(table), F.col("__key")])

    def _aside(self, table: str) -> DataFrame:
        return self.aside.where(F.col("table_name") == table).drop("table_name").withColumnRenamed("row_key", "__key")

    def loaded(self, table: str) -> DataFrame:
        touched, others = self._split(table)
        kept = touched.join(self._aside(table), "__key", "left_anti").select(*touched.columns).distinct()
        return others.unionByName(kept).select(*self.bound.df(table).columns)

    def set_aside(self, table: str) -> DataFrame:
        """Whole rows with their ``row_key`` and ``reason``."""
        return self._split(table)[0].join(self._aside(table), "__key").distinct().withColumnRenamed("__key", "row_key")


def consistent_rows(tables: Mapping[str, DataFrame], model: KeyModel, path: str) -> Settled:
    """Find the rows that can't load if every declared key is to hold.

    A row is set aside if a different row has its key (``conflict``), or if one of its foreign keys names a row
    that doesn't exist or is set aside itself (``reference``). Rows that reference each other keep each other.
    Equal rows count as one. Keys found on the way are stored below ``path``.
    """
    bound = Bound(tables, model)
    counted = _keys(bound).groupBy(KEY).count().where("count > 1").select(KEY)
    repeated = write_collection(counted, f"{path}/repeated")
    shared = KeySet(repeated, f"{path}/repeated-near")
    whole = []
    for t in bound.keyed_tables():
        rows = shared.matching(bound.df(t), [F.lit(t), row_key(bound, t)])
        text = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        whole.append(rows.select(F.lit(t).alias("table_name"), row_key(bound, t).alias("row_key"), text.alias("row")))
    versions = union_all(whole).groupBy(KEY).agg(F.min("row").alias("first"), F.max("row").alias("last"))
    conflicts = write_collection(versions.where("first <> last").select(KEY), f"{path}/conflicts")

    stored = write_collection(links(bound), f"{path}/links")
    unknown = stored.select(*PARENT).distinct().toDF(*KEY).join(_keys(bound), KEY, "left_anti")
    gone = spread(stored, unknown.unionByName(conflicts), PARENT, CHILD, new_version(f"{path}/gone"))
    fallen = gone.where("round > 0").select(*KEY, F.lit(REFERENCE).alias("reason"))
    aside = write_collection(conflicts.select(*KEY, F.lit(CONFLICT).alias("reason")).unionByName(fallen), f"{path}/aside")
    return Settled(bound, KeySet(repeated.unionByName(aside.select(KEY)), f"{path}/touched-near"), aside)


def related_keys(tables: Mapping[str, DataFrame], model: KeyModel, start: DataFrame, path: str) -> DataFrame:
    """``table_name, row_key`` of ``start``, all rows that reference them at any distance, and all that these need.

    First come the rows that reference a chosen row, and so on. Then come the rows that a chosen row references,
    and so on; these bring no others that reference them. A foreign key with a NULL part or an unknown parent
    adds nothing.
    """
    bound = Bound(tables, model)
    stored = write_collection(links(bound), f"{path}/links")
    below = spread(stored, start, PARENT, CHILD, new_version(f"{path}/below"))
    chosen = spread(stored, below, CHILD, PARENT, new_version(f"{path}/chosen"))
    return chosen.select(KEY).join(_keys(bound), KEY, "left_semi")


def rows_with_keys(tables: Mapping[str, DataFrame], model: KeyModel, table: str, chosen: KeySet) -> DataFrame:
    """Every stored row of ``table`` whose key (``table_name, row_key``) is among ``chosen``."""
    return chosen.matching(tables[table], [F.lit(table), row_key(Bound(tables, model), table)])
