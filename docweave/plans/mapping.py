"""Map a whole schema to document collections, driven by its key catalog.

``classify`` decides each table's shape from one counting job and the key
graph (see ``docweave.operators.graph.classify_tables``). The classification
is one row per table, so it is collected to plan the documents:

* ``independent`` tables become flat collections, one document per row;
* ``reference`` tables get one key array per referencing foreign key;
* small parents become ``embed_root`` collections, with small child parents
  (``embedded``) nested inside along acyclic edges and every other child
    as a key array. An ``embedded`` table's own collection holds only the rows
  that no parent has nested, so every row is in some document.

Children are built before parents, to any depth, and nest in arrays. With
``shape="pair"``, a parent with one embedded child gives one document for each
pair instead, and none if it has no child.
Self-references and foreign keys on a cycle only ever become key arrays,
and a child table without a primary key contributes no array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.documents import row_fields, to_document, to_json_text
from docweave.model import ForeignKey, KeyModel, resolve_columns
from docweave.operators.embedding import embed_array, embed_pairs
from docweave.operators.graph import classify_tables
from docweave.operators.keys import table_counts
from docweave.operators.references import ChildKeys, with_references


@dataclass
class Plan:
    tables: Mapping[str, DataFrame]
    model: KeyModel
    strategy: dict[str, str]
    embedded_in: dict[str, list[str]]
    cyclic: set[str]
    shape: str = "array"
    key_case: str = "upper"
    max_array_len: int | None = None
    _docs: dict[str, DataFrame] = field(default_factory=dict)

    def pk(self, table: str) -> list[str]:
        return resolve_columns(self.tables[table], self.model.primary_keys[table].columns)

    def fk_in_pk_order(self, fk: ForeignKey) -> list[str]:
        """The foreign key's child columns, ordered like the parent's primary key."""
        by_ref = dict(zip(fk.ref_columns, fk.columns))
        parent_pk = self.model.primary_keys[fk.ref_table].columns
        return resolve_columns(self.tables[fk.table], [by_ref[c] for c in parent_pk])

    def embeds(self, fk: ForeignKey) -> bool:
        return (
            self.strategy.get(fk.table) == "embedded"
            and fk.ref_table in self.embedded_in.get(fk.table, [])
            and fk.name not in self.cyclic
        )


def classify(
    tables: Mapping[str, DataFrame],
    catalog: DataFrame,
    threshold: int = 10_000,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """``table_name, row_count, strategy, embedded_in`` for every table.

    ``overrides`` maps a table to ``"small"`` or ``"large"`` whatever its
    count, by presenting it as 0 or ``threshold`` rows to the rules; the
    reported ``row_count`` stays the stored count.
    """
    counts = table_counts(tables)
    if overrides:
        sized = counts
        for name, size in overrides.items():
            forced = F.lit(0 if size == "small" else threshold).cast("bigint")
            sized = sized.withColumn("row_count", F.when(F.col("table_name") == name.lower(), forced).otherwise(F.col("row_count")))
        out = classify_tables(sized, catalog, threshold)
        return out.drop("row_count").join(counts, "table_name").select("table_name", "row_count", "strategy", "embedded_in")
    return classify_tables(counts, catalog, threshold)


def check_fields(model: KeyModel) -> None:
    """Raise if two foreign keys would fill one field of their parent's documents."""
    seen = set()
    for fk in model.foreign_keys:
        if (fk.ref_table, fk.document_field.lower()) in seen:
            raise ValueError(f"two foreign keys fill the field {fk.document_field!r} of {fk.ref_table}; each needs its own field name")
        seen.add((fk.ref_table, fk.document_field.lower()))


def reference_plan(tables: Mapping[str, DataFrame], model: KeyModel, max_array_len: int | None = None) -> Plan:
    """Every referenced table as key-array documents, whatever its size."""
    check_fields(model)
    shapes = {table: "reference" for table in sorted(model.parents()) if table in tables}
    return Plan({k.lower(): v for k, v in tables.items()}, model, shapes, {}, model.cyclic_edges(), max_array_len=max_array_len)


def make_plan(
    tables: Mapping[str, DataFrame],
    catalog: DataFrame,
    threshold: int = 10_000,
    overrides: Mapping[str, str] | None = None,
    shape: str = "array",
    key_case: str = "upper",
    max_array_len: int | None = None,
    field_names: Mapping[str, str] | None = None,
) -> tuple[Plan, DataFrame]:
    """Classify the tables. ``field_names`` gives foreign keys, by constraint name, a document field of their own."""
    model = KeyModel.from_catalog(catalog).with_fields(field_names or {})
    classes = classify(tables, catalog, threshold, overrides).cache()
    rows = classes.collect()
    strategy = {r["table_name"]: r["strategy"] for r in rows}
    embedded_in = {r["table_name"]: (r["embedded_in"] or "").split(",") for r in rows if r["embedded_in"]}
    check_fields(model)
    plan = Plan(
        {k.lower(): v for k, v in tables.items()},
        model,
        strategy,
        embedded_in,
        model.cyclic_edges(),
        shape,
        key_case,
        max_array_len,
    )
    return plan, classes


def referencing(plan: Plan, table: str) -> list[ForeignKey]:
    """Foreign keys that give the table's documents a field, in name order. Their child tables have primary keys."""
    return [fk for fk in sorted(plan.model.referencing(table), key=lambda fk: fk.name) if fk.table in plan.model.primary_keys and fk.table in plan.tables]


def key_children(plan: Plan, table: str, without: Sequence[ForeignKey] = ()) -> list[ChildKeys]:
    """The key arrays of the table's documents, but for foreign keys whose children are nested whole."""
    return [
        ChildKeys(fk.table, plan.tables[fk.table], tuple(plan.fk_in_pk_order(fk)), tuple(plan.pk(fk.table)), field=fk.document_field)
        for fk in referencing(plan, table)
        if fk not in without
    ]


def documents(plan: Plan, table: str, embed: bool, rows: DataFrame | None = None) -> DataFrame:
    """The table's rows with a ``document`` holding key arrays and, if ``embed``, nested children.

    With ``rows``, only for these rows of the table.
    """
    key = (table, embed)
    if key in plan._docs and rows is None:
        return plan._docs[key]
    df = plan.tables[table] if rows is None else rows
    nested = [fk for fk in referencing(plan, table) if embed and plan.embeds(fk)]
    if table in plan.model.primary_keys:
        out = with_references(df, plan.pk(table), key_children(plan, table, nested), plan.key_case, plan.max_array_len)
    else:
        out = df.withColumn("document", to_document(row_fields(df, key_case=plan.key_case)))
    shape = plan.shape if len(nested) == 1 else "array"
    for fk in nested:
        child_docs = documents(plan, fk.table, embed)
        child_fk = plan.fk_in_pk_order(fk)
        if shape == "pair":
            out = embed_pairs(out, plan.pk(table), child_docs, child_fk, fk.document_field, key_case=plan.key_case)
        else:
            out = embed_array(out, plan.pk(table), child_docs, child_fk, fk.document_field, sort_by=plan.pk(fk.table), key_case=plan.key_case)
    if rows is None:
        plan._docs[key] = out
    return out


def _collection(name: str, docs: DataFrame) -> DataFrame:
    return docs.select(F.lit(name).alias("collection"), "document", to_json_text(F.col("document")).alias("json_data"))


def independent_collections(plan: Plan) -> dict[str, DataFrame]:
    out = {}
    for table, strategy in sorted(plan.strategy.items()):
        if strategy == "independent" and table in plan.tables:
            df = plan.tables[table]
            out[table] = _collection(table, df.withColumn("document", to_document(row_fields(df, key_case=plan.key_case))))
    return out


def reference_collections(plan: Plan) -> dict[str, DataFrame]:
    return {
        table: _collection(table, documents(plan, table, embed=False))
        for table, strategy in sorted(plan.strategy.items())
        if strategy == "reference" and table in plan.tables
    }


def unheld(plan: Plan, table: str) -> DataFrame:
    """Documents of an embedded table that no parent nests: their key is NULL or unknown in every one."""
    rows = plan.tables[table]
    for fk in plan.model.foreign_keys:
        if fk.table == table and plan.embeds(fk) and fk.ref_table in plan.tables:
            keys = [f"__p_{i}" for i in range(len(plan.pk(fk.ref_table)))]
            parents = plan.tables[fk.ref_table].select(*[F.col(c).alias(k) for c, k in zip(plan.pk(fk.ref_table), keys)])
            same = reduce(lambda a, b: a & b, [F.col(c) == F.col(k) for c, k in zip(plan.fk_in_pk_order(fk), keys)])
            rows = rows.join(parents, same, "left_anti")
    return documents(plan, table, embed=True, rows=rows)


def embedded_collections(plan: Plan) -> dict[str, DataFrame]:
    """Small roots with what they nest, and of each embedded table the rows that are in none of them."""
    build = {"embed_root": lambda table: documents(plan, table, embed=True), "embedded": lambda table: unheld(plan, table)}
    return {
        table: _collection(table, build[strategy](table))
        for table, strategy in sorted(plan.strategy.items())
        if strategy in build and table in plan.tables
    }


def map_schema(plan: Plan) -> dict[str, DataFrame]:
    """Every collection of every shape: ``collection, document, json_data`` per name."""
    return {**independent_collections(plan), **reference_collections(plan), **embedded_collections(plan)}

