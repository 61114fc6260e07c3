"""The foreign-key graph, computed with Spark over the key catalog.

The catalog holds one row per key column. Edges run from a foreign key's
table to the table it references. Reachability is a transitive closure built
by repeated joins until no pair is added; an edge lies on a cycle when its
target reaches its source. Build levels are found the same way: repeat
``level = 1 + max(level of referenced tables)`` until nothing changes. Both
loops run at most once per table in the schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.model import FOREIGN, PRIMARY, KeyModel
from docweave.session import checkpoint_root
from docweave.sqlfiles import load

# DuckDB statements of the key-graph results on the order-entry catalog.
_KEY_GRAPH = load(__package__, "key_graph_edges.sql")
CYCLIC_FOREIGN_KEYS_SQL = _KEY_GRAPH + load(__package__, "cyclic_foreign_keys.sql")
TABLE_BUILD_LEVELS_SQL = _KEY_GRAPH + load(__package__, "table_build_levels.sql")
TABLE_SHAPES_SQL = _KEY_GRAPH + load(__package__, "table_shapes.sql")
CATALOG_PROBLEMS_SQL = load(__package__, "catalog_problems.sql")
RELATIONSHIP_FIELD_COLLISIONS_SQL = load(__package__, "relationship_field_collisions.sql")


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """Normalised catalog: names trimmed and lower-cased, copies removed."""
    cols = {c.lower(): c for c in catalog.columns}

    def low(name: str):
        return F.lower(F.trim(F.col(cols[name])))

    rows = catalog.select(
        F.col(cols["kc_constraint_name"]).alias("constraint_name"),
        F.upper(F.trim(F.col(cols["kc_constraint_type"]))).alias("constraint_type"),
        low("kc_table_name").alias("table_name"),
        low("kc_column_name").alias("column_name"),
        F.col(cols["kc_key_sequence"]).cast("bigint").alias("key_sequence"),
        low("kc_ref_table_name").alias("ref_table_name"),
        low("kc_ref_column_name").alias("ref_column_name"),
    )
    return rows.dropDuplicates(["constraint_name", "key_sequence"])


def edges(catalog: DataFrame) -> DataFrame:
    """One row per foreign key: ``constraint_name, table_name, ref_table_name``."""
    return (
        catalog_rows(catalog)
        .where(F.col("constraint_type") == FOREIGN)
        .groupBy("constraint_name")
        .agg(F.first("table_name").alias("table_name"), F.first("ref_table_name").alias("ref_table_name"))
    )


def reachability(edge_df: DataFrame) -> DataFrame:
    """All pairs ``(src, dst)`` with a directed path from ``src`` to ``dst``."""
    checkpoint_root(edge_df.sparkSession)
    step = edge_df.select(F.col("table_name").alias("src"), F.col("ref_table_name").alias("dst")).distinct().cache()
    reach = step
    size = reach.count()
    while True:
        longer = reach.alias("r").join(step.alias("s"), F.col("r.dst") == F.col("s.src")).select(
            F.col("r.src").alias("src"), F.col("s.dst").alias("dst")
        )
        # Each round is checkpointed, so the next one starts from stored
        # pairs instead of replaying every earlier join.
        grown = reach.unionByName(longer).distinct().checkpoint()
        grown_size = grown.count()
        if grown_size == size:
            return grown
        reach, size = grown, grown_size


def key_graph_cycles(catalog: DataFrame) -> DataFrame:
    """Foreign keys whose edge lies on a directed cycle, with their strongly connected set."""
    e = edges(catalog).cache()
    reach = reachability(e)
    on_cycle = e.join(
        reach.select(F.col("src").alias("ref_table_name"), F.col("dst").alias("table_name")),
        ["table_name", "ref_table_name"],
        "left_semi",
    )
    on_cycle = on_cycle.unionByName(e.where(F.col("table_name") == F.col("ref_table_name"))).distinct()
    # A table's strongly connected set: itself plus every table it reaches and is reached by.
    mutual = reach.alias("a").join(
        reach.alias("b"), (F.col("a.src") == F.col("b.dst")) & (F.col("a.dst") == F.col("b.src"))
    ).select(F.col("a.src").alias("table_name"), F.col("a.dst").alias("member"))
    component = mutual.groupBy("table_name").agg(F.min("member").alias("m"))
    out = on_cycle.join(component, "table_name", "left").select(
        "constraint_name",
        "table_name",
        "ref_table_name",
        (F.col("table_name") == F.col("ref_table_name")).alias("self_reference"),
        F.least(F.col("table_name"), F.coalesce(F.col("m"), F.col("table_name"))).alias("component"),
    )
    return out.cache()


def acyclic_edges(catalog: DataFrame) -> DataFrame:
    """Foreign-key edges that are neither self-references nor on a cycle, as the key model tells."""
    cyclic = KeyModel.from_catalog(catalog).cyclic_edges()
    return edges(catalog).where(~F.col("constraint_name").isin(sorted(cyclic)))


def nesting_levels(catalog: DataFrame) -> DataFrame:
    """Each catalog table's depth: 0 without outgoing acyclic edges, else 1 + deepest referenced."""
    checkpoint_root(catalog.sparkSession)
    rows = catalog_rows(catalog)
    tables = (
        rows.select("table_name")
        .unionByName(rows.where(F.col("ref_table_name").isNotNull()).select(F.col("ref_table_name").alias("table_name")))
        .distinct()
        .cache()
    )
    e = acyclic_edges(catalog).select("table_name", "ref_table_name").distinct().cache()
    levels = tables.withColumn("level", F.lit(0)).checkpoint()
    while True:
        deeper = (
            e.join(levels.select(F.col("table_name").alias("ref_table_name"), "level"), "ref_table_name")
            .groupBy("table_name")
            .agg((F.max("level") + 1).alias("next"))
        )
        # Checkpointing each round keeps the plan from growing with the loop.
        updated = (
            tables.join(deeper, "table_name", "left")
            .select("table_name", F.coalesce(F.col("next"), F.lit(0)).alias("level"))
            .checkpoint()
        )
        changed = updated.join(levels.withColumnRenamed("level", "old"), "table_name").where(
            F.col("level") != F.col("old")
        ).count()
        levels = updated
        if changed == 0:
            return levels.select("table_name", F.col("level").cast("int").alias("level"))


def schema_frame(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name)`` for the given tables' schemas, in lower case."""
    rows = [(name.lower(), c.lower()) for name, df in tables.items() for c in df.columns]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def key_model_check(spark: SparkSession, catalog: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Catalog problems: unknown names, parents without keys, mismatched or gapped keys."""
    rows = catalog_rows(catalog).cache()
    cols = schema_frame(spark, tables).cache()
    known = cols.select("table_name").distinct()
    named_tables = rows.select("constraint_name", "table_name").unionByName(
        rows.where(F.col("ref_table_name").isNotNull()).select("constraint_name", F.col("ref_table_name").alias("table_name"))
    )
    unknown_table = named_tables.join(known, "table_name", "left_anti").select(
        "constraint_name", F.lit("unknown_table").alias("problem")
    )
    named_columns = rows.select("constraint_name", "table_name", "column_name").unionByName(
        rows.where(F.col("ref_table_name").isNotNull()).select(
            "constraint_name", F.col("ref_table_name").alias("table_name"), F.col("ref_column_name").alias("column_name")
        )
    )
    unknown_column = (
        named_columns.join(known, "table_name", "left_semi")
        .join(cols, ["table_name", "column_name"], "left_anti")
        .select("constraint_name", F.lit("unknown_column").alias("problem"))
    )
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("key_sequence", "column_name"))), lambda x: x["column_name"])
    ordered_ref = F.transform(
        F.array_sort(F.collect_list(F.struct("key_sequence", "ref_column_name"))), lambda x: x["ref_column_name"]
    )
    pk = (
        rows.where(F.col("constraint_type") == PRIMARY)
        .groupBy("table_name")
        .agg(ordered.alias("pk_columns"))
        .withColumnRenamed("table_name", "ref_table_name")
    )
    fk = (
        rows.where(F.col("constraint_type") == FOREIGN)
        .groupBy("constraint_name")
        .agg(F.first("ref_table_name").alias("ref_table_name"), ordered_ref.alias("ref_columns"))
    )
    with_pk = fk.join(pk, "ref_table_name", "left")
    no_parent_key = with_pk.where(F.col("pk_columns").isNull()).select(
        "constraint_name", F.lit("no_parent_key").alias("problem")
    )
    key_mismatch = with_pk.where(F.col("pk_columns").isNotNull() & (F.col("pk_columns") != F.col("ref_columns"))).select(
        "constraint_name", F.lit("key_mismatch").alias("problem")
    )
    sequences = rows.groupBy("constraint_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("key_sequence").alias("lo"), F.max("key_sequence").alias("hi")
    )
    bad_sequence = sequences.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).select(
        "constraint_name", F.lit("bad_sequence").alias("problem")
    )
    return (
        unknown_table.unionByName(unknown_column)
        .unionByName(no_parent_key)
        .unionByName(key_mismatch)
        .unionByName(bad_sequence)
        .distinct()
    )


def name_collision_check(spark: SparkSession, catalog: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(parent, child) pairs whose relationship field would collide, and why."""
    e = edges(catalog)
    cols = schema_frame(spark, tables)
    column = (
        e.join(cols, (e["ref_table_name"] == cols["table_name"]) & (e["table_name"] == cols["column_name"]), "left_semi")
        .select(F.col("ref_table_name").alias("parent_table"), F.col("table_name").alias("child_table"))
        .withColumn("reason", F.lit("column"))
    )
    second = (
        e.groupBy(F.col("ref_table_name").alias("parent_table"), F.col("table_name").alias("child_table"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("parent_table", "child_table", F.lit("second_edge").alias("reason"))
    )
    return column.unionByName(second).distinct()


def classify_tables(counts: DataFrame, catalog: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Each table's document shape from its stored row count and key role.

    ``counts`` holds ``table_name, row_count``. The first matching rule wins:
    no parent role and no primary key gives ``skipped``; no parent role gives
    ``independent``; a parent with at least ``threshold`` rows gives
    ``reference``; a smaller parent that is the child of another smaller
    parent, along an edge that is neither a self-reference nor on a cycle,
    gives ``embedded``; any other smaller parent gives ``embed_root``.
    """
    rows = catalog_rows(catalog)
    keyed = rows.where(F.col("constraint_type") == PRIMARY).select("table_name").distinct().withColumn("has_pk", F.lit(True))
    parents = edges(catalog).select(F.col("ref_table_name").alias("table_name")).distinct().withColumn("is_parent", F.lit(True))
    sized = (
        counts.select(F.lower(F.col("table_name")).alias("table_name"), "row_count")
        .join(keyed, "table_name", "left")
        .join(parents, "table_name", "left")
        .withColumn("small_parent", F.coalesce(F.col("is_parent"), F.lit(False)) & (F.col("row_count") < threshold))
    )
    small = sized.where("small_parent").select("table_name")
    e = acyclic_edges(catalog)
    holders = (
        e.join(small, "table_name", "left_semi")
        .join(small.withColumnRenamed("table_name", "ref_table_name"), "ref_table_name", "left_semi")
        .groupBy("table_name")
        .agg(F.concat_ws(",", F.array_sort(F.collect_set("ref_table_name"))).alias("embedded_in"))
    )
    out = sized.join(holders, "table_name", "left")
    strategy = (
        F.when(F.col("is_parent").isNull() & F.col("has_pk").isNull(), F.lit("skipped"))
        .when(F.col("is_parent").isNull(), F.lit("independent"))
        .when(F.col("row_count") >= threshold, F.lit("reference"))
        .when(F.col("embedded_in").isNotNull(), F.lit("embedded"))
        .otherwise(F.lit("embed_root"))
    )
    return out.select(
        "table_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        strategy.alias("strategy"),
        F.when(strategy == "embedded", F.col("embedded_in")).alias("embedded_in"),
    )
