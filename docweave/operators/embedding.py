"""Embedded documents: a small child parent nested inside its own parent.

``embed_pairs`` is the classic form: an inner join that yields one parent
document per (parent, child) pair and drops childless parents. ``embed_array``
gives one document per parent with every child nested in an array, keeping
childless parents with ``[]``; use it whenever a parent embeds more than one
child, since pairs of two embedded siblings would form a product.

Embedding applies only to small parents (below the size threshold), so the
nested child documents of one parent are bounded by that threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.documents import add_field, all_not_null, field_name, to_object


def _with_document(parent: DataFrame, key_case: str) -> DataFrame:
    """The parent with its document so far, if need be one built from its row."""
    return parent if "document" in parent.columns else parent.withColumn("document", to_object(parent, key_case=key_case))


def _condition(left: DataFrame, left_cols: Sequence[str], right: DataFrame, right_cols: Sequence[str]):
    # Right-hand key columns carry unique names, so plain names resolve.
    cond = None
    for a, b in zip(left_cols, right_cols):
        c = F.col(a) == F.col(b)
        cond = c if cond is None else cond & c
    return cond


def embed_pairs(
    parent: DataFrame,
    parent_key: Sequence[str],
    child_docs: DataFrame,
    child_fk: Sequence[str],
    field: str,
    child_columns: Sequence[str] = (),
    key_case: str = "upper",
) -> DataFrame:
    """One row per matching (parent, child) pair.

    ``child_docs`` must hold ``child_fk`` and a ``document`` struct. The
    result keeps the parent's columns, the ``child_columns`` requested from
    the child (prefixed by nothing; they must not clash) and a new
    ``document``: the parent's fields followed by the child document under
    ``field`` in ``key_case``.
    """
    parent = _with_document(parent, key_case)
    keys = [f"__e_{i}" for i in range(len(child_fk))]
    right = child_docs.where(all_not_null(child_fk)).select(
        *[F.col(c).alias(k) for c, k in zip(child_fk, keys)],
        *[F.col(c) for c in child_columns],
        F.col("document").alias("__child"),
    )
    joined = parent.join(right, _condition(parent, parent_key, right, keys), "inner").drop(*keys)
    return add_field(joined, field_name(field, key_case), F.col("__child")).drop("__child")


def embed_array(
    parent: DataFrame,
    parent_key: Sequence[str],
    child_docs: DataFrame,
    child_fk: Sequence[str],
    field: str,
    sort_by: Sequence[str],
    key_column: str | None = None,
    key_case: str = "upper",
) -> DataFrame:
    """One row per parent with its children's documents in an array.

    Children are ordered by ``sort_by``. ``key_column``, if given, names an
    extra output column holding the embedded children's ``sort_by`` values
    (the first one) in the same order.
    """
    parent = _with_document(parent, key_case)
    keys = [f"__e_{i}" for i in range(len(child_fk))]
    entry = F.struct(F.struct(*[F.col(c) for c in sort_by]).alias("k"), F.col("document").alias("v"))
    grouped = (
        child_docs.where(all_not_null(child_fk))
        .groupBy(*[F.col(c).alias(k) for c, k in zip(child_fk, keys)])
        .agg(F.sort_array(F.collect_list(entry)).alias("__entries"))
    )
    joined = parent.join(grouped, _condition(parent, parent_key, grouped, keys), "left").drop(*keys)
    entry_type = joined.schema["__entries"].dataType
    joined = joined.withColumn("__entries", F.coalesce(F.col("__entries"), F.array().cast(entry_type)))
    children = F.transform(F.col("__entries"), lambda x: x["v"])
    out = add_field(joined, field_name(field, key_case), children)
    if key_column:
        out = out.withColumn(key_column, F.transform(F.col("__entries"), lambda x: x["k"][sort_by[0]]))
    return out.drop("__entries")

