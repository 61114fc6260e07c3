"""Key checks and the key graph against brute-force answers on small inputs."""

from __future__ import annotations

import tempfile
from collections import Counter

from golden import CATALOG_SCHEMA, catalog, tables

from docweave.model import KeyModel
from docweave.operators import graph as G
from docweave.operators import keys as K


def test_orphans_and_duplicates(spark, tmp_path):
    t = tables(spark)
    t["sale"] = spark.createDataFrame([(100, 1), (100, 1), (105, 1), (None, 2)], "x_buyer int, x_no int")
    model = KeyModel.from_catalog(catalog(spark))
    orphans = [(r["constraint_name"], r["child_key"], r["parent_key"]) for r in K.orphan_rows(t, model, str(tmp_path)).collect()]
    assert sorted(orphans) == [("FK_SALE_BUYER", "105|1", "105"), ("FK_SHOP_TOWN", "201", "99")]
    dups = [(r["table_name"], r["key_value"], r["rows"], r["versions"]) for r in K.duplicate_keys(t, model).collect()]
    assert dups == [("sale", "100|1", 2, 1)]


def test_relationship_profile_brute_force(spark, sf001):
    from docweave.sources.tables import KEYED_TABLES, read_tables

    tabs = read_tables(spark, sf001, KEYED_TABLES)
    model = KeyModel.from_catalog(spark.read.parquet(f"{sf001}/key_constraint.parquet"))
    got = {r["constraint_name"]: r.asDict() for r in K.relationship_profile(tabs, model).collect()}
    fk = model.foreign_key("FK_ORDER_ACCOUNT")
    parents = Counter(r[0] for r in tabs["account"].select("ac_accountkey").collect())
    children = [r[0] for r in tabs["purchase_order"].select("po_accountkey").collect()]
    matched = sum(1 for c in children if c is not None and c in parents)
    orphan = sum(1 for c in children if c is not None and c not in parents)
    fanout = Counter(c for c in children if c is not None and c in parents)
    row = got[fk.name]
    assert row["parent_rows"] == sum(parents.values())
    assert row["matched_children"] == matched
    assert row["orphan_children"] == orphan
    assert row["null_children"] == sum(1 for c in children if c is None)
    assert row["max_fanout"] == max(fanout.values())
    assert row["childless_parents"] == sum(n for k, n in parents.items() if k not in fanout)
    top = K.hot_parents(tabs, model).where(f"constraint_name = '{fk.name}'").orderBy("rank").collect()
    expected = sorted(fanout.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(int(r["parent_key"]), r["children"]) for r in top] == expected


def _catalog(spark, fks):
    rows = []
    tables = sorted({t for fk in fks for t in fk[1:3]})
    for t in tables:
        rows.append((f"PK_{t.upper()}", "PRIMARY KEY", t.upper(), "ID", 1, None, None))
    for name, child, parent in fks:
        rows.append((name, "FOREIGN KEY", child.upper(), f"{parent.upper()}_ID", 1, parent.upper(), "ID"))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_cycles_and_levels(spark):
    # Made-up graph: a chain a -> b -> c, a self-reference on e, and a two-table cycle c <-> d.
    cat = _catalog(spark, [("F1", "a", "b"), ("F2", "b", "c"), ("F3", "e", "e"), ("F4", "c", "d"), ("F5", "d", "c")])
    cycles = {r["constraint_name"]: (r["self_reference"], r["component"]) for r in G.key_graph_cycles(cat).collect()}
    assert cycles == {"F3": (True, "e"), "F4": (False, "c"), "F5": (False, "c")}
    levels = {r["table_name"]: r["level"] for r in G.nesting_levels(cat).collect()}
    assert levels == {"a": 2, "b": 1, "c": 0, "d": 0, "e": 0}


def test_catalog_checks(spark):
    cat = catalog(spark)
    assert G.key_model_check(spark, cat, tables(spark)).count() == 0
    assert G.name_collision_check(spark, cat, tables(spark)).count() == 0
    broken = cat.unionByName(
        spark.createDataFrame(
            [("FK_BAD", "FOREIGN KEY", "SHOP", "S_TOWN", 2, "NOWHERE", "ID")], CATALOG_SCHEMA
        )
    )
    problems = {(r["constraint_name"], r["problem"]) for r in G.key_model_check(spark, broken, tables(spark)).collect()}
    assert ("FK_BAD", "unknown_table") in problems
    assert ("FK_BAD", "bad_sequence") in problems


def test_load_table_is_all_or_nothing(spark):
    import pytest

    from docweave.operators.loading import load_table

    # Made-up area rows; the second name is longer than its declared 25 characters.
    good = spark.createDataFrame([(1, "north", None)], "a bigint, b string, c string")
    loaded = load_table(good, "area", by_position=True)
    assert loaded.columns == ["ar_areakey", "ar_name", "ar_comment"] and loaded.count() == 1
    bad = spark.createDataFrame([(1, "north", None), (2, "x" * 26, None)], "ar_areakey bigint, ar_name string, ar_comment string")
    with pytest.raises(Exception, match="ar_name too_long"):
        load_table(bad, "area").write.mode("overwrite").parquet(tempfile.mkdtemp(prefix="docweave-load-") + "/t")
