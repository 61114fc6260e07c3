"""Choosing document shapes by the size that documents would reach.

A document's size is that of its own row plus those of what it holds, so sizes
add up along the key graph without any document being built: children come
first, and each parent key gets the sum of its children's sizes. A hot parent is
one number, however large its document would be.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.documents import all_not_null, to_json_text, to_object
from docweave.model import ForeignKey, KeyModel
from docweave.operators.keys import Bound
from docweave.plans.restore import parents_first
from docweave.sources.collections import write_collection

FLAT, EMBED, REFERENCE = "flat", "embed", "reference"


def _key_size(bound: Bound, table: str) -> Column:
    """Bytes of a row's primary key inside a key array."""
    columns = bound.pk(table)
    return F.octet_length(F.col(columns[0]).cast("string")) if len(columns) == 1 else F.octet_length(to_json_text(to_object(bound.df(table), columns)))


def shapes_by_size(tables: Mapping[str, DataFrame], model: KeyModel, limit: int, path: str) -> list[tuple[str, str, float]]:
    """(table, shape, bytes of the largest document that embeds all children) for each table with a primary key.

    A parent embeds its children's documents, in the shapes chosen for these, if its largest document then has at
    most ``limit`` bytes; otherwise it holds their keys. Foreign keys on a cycle always give keys. Each row's
    sizes are stored below ``path``.
    """
    bound, cyclic, found = Bound(tables, model), model.cyclic_edges(), []
    sizes: dict[str, DataFrame] = {}

    def held(fk: ForeignKey, size: str) -> DataFrame:
        """Bytes of a parent's array for this foreign key: its entries and the commas between them."""
        columns = bound.fk_in_pk_order(fk)
        # Keys on a cycle may belong to a table that comes later, but their sizes don't depend on its shape.
        keys = bound.df(fk.table).select(*columns, _key_size(bound, fk.table).alias("key"))
        child = (keys if fk.name in cyclic else sizes[fk.table]).where(all_not_null(columns))
        total = (F.sum(size) + F.count("*") - 1).alias(f"{fk.name}:{size}")
        return child.groupBy(*[F.col(c).alias(k) for c, k in zip(columns, bound.pk(fk.ref_table))]).agg(total)

    for table in reversed(parents_first(model)):
        if table not in bound.keyed_tables():
            continue
        df, references = bound.df(table), [fk for fk in model.referencing(table) if fk.table in bound.keyed_tables()]
        keys = list(dict.fromkeys(c for fk in model.outgoing(table) if fk.ref_table in bound.keyed_tables() for c in bound.fk_in_pk_order(fk)))
        own = F.octet_length(to_json_text(to_object(df))).cast("long")
        rows = df.select(*dict.fromkeys([*bound.pk(table), *keys]), own.alias("own"), _key_size(bound, table).cast("long").alias("key"))
        for fk in references:
            for size in ("key",) if fk.name in cyclic else ("key", "size"):
                rows = rows.join(held(fk, size), bound.pk(table), "left")
        # ,"FIELD":[]
        frame = sum(len(fk.document_field) + 6 for fk in references)
        entry = lambda fk, size: F.coalesce(F.col(f"`{fk.name}:{size}`"), F.lit(0))
        total = lambda size: F.col("own") + frame + sum((entry(fk, "key" if fk.name in cyclic else size) for fk in references), F.lit(0))
        stored = write_collection(rows.select(*dict.fromkeys([*bound.pk(table), *keys]), "key", total("size").alias("embedded"), total("key").alias("referenced")), f"{path}/{table}")
        largest = stored.agg(F.max("embedded")).first()[0] or 0
        shape = FLAT if not references else EMBED if largest <= limit else REFERENCE
        sizes[table] = stored.withColumn("size", F.col("referenced" if shape == REFERENCE else "embedded"))
        found.append((table, shape, float(largest)))
    return found
