"""Rebuild tables from the documents that a mapping made of them.

A document is a row with a field for each table that references it. That field
holds either whole documents of the other table or only their keys. Tables are
taken parents first: a table's documents are those of its own collection and
those found inside its parents', at any depth.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.model import ForeignKey, KeyModel
from docweave.operators.keys import distinct_rows, union_all
from docweave.sources.collections import write_collection


def parents_first(model: KeyModel) -> list[str]:
    """Tables in an order where each comes after those it references. Keys on a cycle don't count."""
    cyclic, left, order = model.cyclic_edges(), set(model.tables()), []
    while left:
        ready = sorted(t for t in left if not any(fk.ref_table in left for fk in model.outgoing(t) if fk.name not in cyclic))
        order += ready
        left -= set(ready)
    return order


def _elements(field: Column) -> Column:
    """The JSON texts in a field that holds an array, or one object."""
    return F.when(field.startswith("["), F.from_json(field, "array<string>")).otherwise(F.array(field))


def _is_row(text: Column, key: tuple[str, ...]) -> Column:
    """A nested document has more fields than its key: at least the array of whatever references it."""
    names = F.json_object_keys(text)
    return F.size(F.array_except(names, F.array(*[F.lit(c.upper()) for c in key]))) > 0


def restore(
    collections: Mapping[str, DataFrame], model: KeyModel, schemas: Mapping[str, T.StructType], path: str
) -> dict[str, DataFrame]:
    """Each table's distinct rows, with the columns and types of ``schemas``.

    ``collections`` hold ``json_data``. Rows and documents that were nested are stored below ``path`` on the way. Text that
    is no valid document makes the run fail.
    """
    cyclic, parents = model.cyclic_edges(), model.parents()

    def may_nest(fk: ForeignKey) -> bool:
        return fk.name not in cyclic and fk.table in parents and fk.table in model.primary_keys

    nested: dict[str, list[DataFrame]] = {}
    tables = {}
    for table in parents_first(model):
        texts = [docs.select("json_data") for name, docs in collections.items() if name == table] + nested.get(table, [])
        if not texts:
            continue
        inner = [fk for fk in model.referencing(table) if may_nest(fk)]
        columns = schemas[table]
        fields = [T.StructField(f.name.upper(), f.dataType) for f in columns] + [T.StructField(fk.document_field.upper(), T.StringType()) for fk in inner]
        parsed = union_all(texts).select(F.from_json("json_data", T.StructType(fields), {"mode": "FAILFAST"}).alias("doc"))
        for fk in inner:
            elements = parsed.select(F.explode(_elements(F.col("doc")[fk.document_field.upper()])).alias("json_data"))
            rows = elements.where(_is_row(F.col("json_data"), model.primary_keys[fk.table].columns))
            nested.setdefault(fk.table, []).append(write_collection(rows, f"{path}/{table}-{fk.name}"))
        rows = parsed.select(*[F.col("doc")[f.name.upper()].alias(f.name) for f in columns])
        tables[table] = distinct_rows(write_collection(rows, f"{path}/{table}"), f"{path}/{table}-distinct")
    return tables
