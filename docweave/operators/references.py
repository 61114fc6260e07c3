"""Reference documents: a parent row plus one array of child keys per relationship.

The child is grouped by its foreign key *before* the join, so each grouped row
is unique on the key and the left join can never multiply parent rows, however
many children a parent has (an aggregate-then-join plan that Catalyst would not
pick by itself from the join-then-group SQL form). ``collect_list`` runs as a
two-phase ``ObjectHashAggregate``: each map task combines its own rows per key
before the shuffle, so a hot parent key ships one partial list per task rather
than one record per child row.

A document holds its whole array in one row; the array cannot be split across
tasks without splitting the document. With ``max_array_len`` child rows are
counted per key first, and a run stops before any array is built if one would
exceed what the store accepts. Arrays are never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.documents import all_not_null, field_name, renamed_type, row_fields, to_document


@dataclass(frozen=True)
class ChildKeys:
    """One relationship of a parent document.

    ``child`` holds the rows; ``fk_columns`` are its foreign-key columns, paired
    by position with the parent's key columns; ``elements`` are the child
    columns collected into the array. With one element and
    ``as_objects=False`` the array holds scalars, otherwise objects.
    ``field`` names the array (default: the child's name).
    """

    name: str
    child: DataFrame
    fk_columns: tuple[str, ...]
    elements: tuple[str, ...]
    as_objects: bool | None = None
    sort_by: tuple[str, ...] | None = None
    dedupe: bool = False
    empty_placeholder: bool = False
    field: str | None = None

    @property
    def objects(self) -> bool:
        return self.as_objects if self.as_objects is not None else len(self.elements) > 1


def key_arrays(spec: ChildKeys, out_key: Sequence[str], column: str) -> DataFrame:
    """Child rows grouped by foreign key: ``out_key`` columns plus an array column.

    Rows with a NULL key part match no parent and are dropped first. The array
    is sorted by ``sort_by`` (default: the elements in order), repeats kept.
    """
    child = spec.child
    if spec.dedupe:
        child = child.dropDuplicates()
    child = child.where(all_not_null(spec.fk_columns))
    sort_by = tuple(spec.sort_by or spec.elements)
    if spec.objects:
        element: Column = F.struct(*[F.col(c) for c in spec.elements])
    else:
        element = F.col(spec.elements[0])
    if sort_by == tuple(spec.elements) or not spec.objects:
        collected = F.sort_array(F.collect_list(element))
    else:
        keyed = F.struct(F.struct(*[F.col(c) for c in sort_by]).alias("k"), element.alias("v"))
        collected = F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["v"])
    grouped = child.groupBy(*[F.col(fk).alias(k) for fk, k in zip(spec.fk_columns, out_key)]).agg(
        collected.alias(column)
    )
    return grouped


class ArrayTooLong(ValueError):
    pass


def check_array_lengths(parent: DataFrame, parent_key: Sequence[str], spec: ChildKeys, limit: int) -> None:
    """Raise ``ArrayTooLong`` if a parent has more than ``limit`` child rows. Runs at once, on counts alone."""
    child = spec.child.dropDuplicates() if spec.dedupe else spec.child
    counts = child.where(all_not_null(spec.fk_columns)).groupBy(*[F.col(fk).alias(k) for fk, k in zip(spec.fk_columns, parent_key)]).agg(F.count("*").alias("__n"))
    found = counts.where(F.col("__n") > limit).join(parent.select(*parent_key), list(parent_key), "left_semi").first()
    if found is not None:
        key = "|".join(str(found[k]) for k in parent_key)
        raise ArrayTooLong(f"{spec.name}: key array longer than {limit} for parent key {key}: {found['__n']} rows")


def with_references(
    parent: DataFrame,
    parent_key: Sequence[str],
    children: Sequence[ChildKeys],
    key_case: str = "upper",
    max_array_len: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Parent rows with one key-array column per child, plus ``document``.

    The output keeps the parent's columns, adds one array column per child
    (named by ``ChildKeys.field`` or the child name, lower case, with
    lower-case struct fields) and a ``document`` struct: the parent's fields,
    then the arrays, all names in ``key_case``. Childless parents get ``[]``
    (or ``[{}]`` with ``empty_placeholder``). With ``max_array_len`` the call
    raises ``ArrayTooLong`` if an array would be longer.
    """
    if dedupe:
        parent = parent.dropDuplicates()
    parent_columns = list(parent.columns)
    out = parent
    array_columns: list[str] = []
    for i, spec in enumerate(children):
        column = spec.field or spec.name
        if column.lower() in {c.lower() for c in parent_columns + array_columns}:
            raise ValueError(f"relationship field {column!r} collides with another field of the parent")
        keys = [f"__k{i}_{j}" for j in range(len(parent_key))]
        if max_array_len is not None:
            check_array_lengths(parent, parent_key, spec, max_array_len)
        grouped = key_arrays(spec, keys, column)
        # Joined by unique column names, so a self-reference (a table that is
        # its own child) resolves without ambiguity.
        cond = None
        for pk, k in zip(parent_key, keys):
            c = F.col(pk) == F.col(k)
            cond = c if cond is None else cond & c
        out = out.join(grouped, cond, "left").drop(*keys)
        array_type = out.schema[column].dataType
        if spec.empty_placeholder and spec.objects:
            # A join-then-aggregate mapping turns a childless
            # parent's NULL row into one object with every field NULL.
            empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in array_type.elementType.fields])
            default = F.array(empty)
        else:
            default = F.array().cast(array_type)
        out = out.withColumn(column, F.coalesce(F.col(column), default))
        array_columns.append(column)
    doc_fields = row_fields(out, parent_columns, key_case) + [
        F.col(c).cast(renamed_type(out.schema[c].dataType, key_case)).alias(field_name(c, key_case)) for c in array_columns
    ]
    return out.withColumn("document", to_document(doc_fields))


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The greatest full row of each key value, a deterministic pick among conflicting versions.

    Identical repeats collapse as well. It runs as one aggregate, partial on
    each map task, so a hot key never gathers its rows in one place.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("__row"))
    return best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)
