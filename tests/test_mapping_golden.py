"""The whole-schema mapping on a small hand-worked schema, against expected documents."""

from __future__ import annotations

from conftest import canonical
from golden import BUYERS, SHOPS, ZONE_ARRAY, ZONE_PAIRS, catalog, tables

from docweave.plans import mapping as M


def _docs(df):
    return sorted(canonical(r["json_data"]) for r in df.collect())


def _expected(texts):
    return sorted(canonical(t) for t in texts)


def test_classification(spark):
    classes = {r["table_name"]: (r["strategy"], r["embedded_in"]) for r in M.classify(tables(spark), catalog(spark), 3).collect()}
    assert classes == {
        "zone": ("embed_root", None),
        "town": ("embedded", "zone"),
        "buyer": ("reference", None),
        "shop": ("independent", None),
        "sale": ("independent", None),
    }


def test_threshold_boundary(spark):
    # buyer has exactly 3 rows: at threshold 3 it is large; at 4 it is a small child of the small town.
    at = {r["table_name"]: r["strategy"] for r in M.classify(tables(spark), catalog(spark), 3).collect()}
    above = {r["table_name"]: r["strategy"] for r in M.classify(tables(spark), catalog(spark), 4).collect()}
    assert at["buyer"] == "reference"
    assert above["buyer"] == "embedded"


def test_pair_shape_drops_childless_parents(spark):
    plan, _ = M.make_plan(tables(spark), catalog(spark), threshold=3, shape="pair")
    zone = M.embedded_collections(plan)["zone"]
    assert _docs(zone) == _expected(ZONE_PAIRS)


def test_array_shape_keeps_childless_parents(spark):
    plan, _ = M.make_plan(tables(spark), catalog(spark), threshold=3, shape="array")
    zone = M.embedded_collections(plan)["zone"]
    assert _docs(zone) == _expected(ZONE_ARRAY)


def test_reference_and_independent(spark):
    plan, _ = M.make_plan(tables(spark), catalog(spark), threshold=3)
    everything = M.map_schema(plan)
    assert set(everything) == {"zone", "town", "buyer", "shop", "sale"}
    assert _docs(everything["buyer"]) == _expected(BUYERS)
    assert _docs(everything["shop"]) == _expected(SHOPS)
    assert len(_docs(everything["sale"])) == 3


def test_overrides_force_a_size(spark):
    classes = {r["table_name"]: r["strategy"] for r in M.classify(tables(spark), catalog(spark), 3, {"buyer": "small"}).collect()}
    assert classes["buyer"] == "embedded"


def test_placeholder_for_childless_composite_keys(spark):
    from docweave.operators.references import ChildKeys, with_references

    t = tables(spark)
    docs = with_references(
        t["buyer"], ["b_id"], [ChildKeys("sale", t["sale"], ("x_buyer",), ("x_buyer", "x_no"), empty_placeholder=True)]
    )
    text = {r["b_id"]: r["json"] for r in docs.selectExpr("b_id", "to_json(document) AS json").collect()}
    assert '"SALE":[{}]' in text[101]


def test_name_collision_raises(spark):
    import pytest

    from docweave.operators.references import ChildKeys, with_references

    t = tables(spark)
    parent = t["buyer"].withColumnRenamed("b_note", "sale")
    with pytest.raises(ValueError):
        with_references(parent, ["b_id"], [ChildKeys("sale", t["sale"], ("x_buyer",), ("x_no",))])


def test_size_boundary_at_ten_thousand(spark):
    from golden import CATALOG_SCHEMA

    cat = spark.createDataFrame(
        [
            ("PK_SMALL", "PRIMARY KEY", "SMALL", "ID", 1, None, None),
            ("PK_LARGE", "PRIMARY KEY", "LARGE", "ID", 1, None, None),
            ("PK_KID", "PRIMARY KEY", "KID", "ID", 1, None, None),
            ("FK_KID_SMALL", "FOREIGN KEY", "KID", "SMALL_ID", 1, "SMALL", "ID"),
            ("FK_KID_LARGE", "FOREIGN KEY", "KID", "LARGE_ID", 1, "LARGE", "ID"),
        ],
        CATALOG_SCHEMA,
    )
    tabs = {
        "small": spark.range(9_999).withColumnRenamed("id", "id"),
        "large": spark.range(10_000),
        "kid": spark.range(3).selectExpr("id", "id AS small_id", "id AS large_id"),
    }
    classes = {r["table_name"]: r["strategy"] for r in M.classify(tabs, cat).collect()}
    assert classes == {"small": "embed_root", "large": "reference", "kid": "independent"}


def test_chain_of_small_parents_nests_fully(spark):
    # At threshold 4 zone, town and buyer are all small: buyer nests in town, town in zone.
    plan, _ = M.make_plan(tables(spark), catalog(spark), threshold=4, shape="array")
    collections = M.map_schema(plan)
    assert set(collections) == {"zone", "town", "buyer", "shop", "sale"}
    docs = {r["json_data"] for r in collections["zone"].collect()}
    north = next(canonical(d) for d in docs if '"Z_ID":1' in d)
    expected = canonical(
        '{"Z_ID":1,"Z_NAME":"north","TOWN":['
        '{"T_ID":10,"T_ZONE":1,"SHOP":[200],"BUYER":['
        '{"B_ID":100,"B_TOWN":10,"B_NOTE":"vip","SALE":[{"X_BUYER":100,"X_NO":1},{"X_BUYER":100,"X_NO":2}]},'
        '{"B_ID":101,"B_TOWN":10,"SALE":[]}]},'
        '{"T_ID":11,"T_ZONE":1,"SHOP":[],"BUYER":[]}]}'
    )
    assert north == expected


def test_array_limit_raises_instead_of_truncating(spark):
    import pytest

    from docweave.operators.references import ArrayTooLong, ChildKeys, with_references

    t = tables(spark)
    # The call itself raises: no plan that collects an array exists yet.
    with pytest.raises(ArrayTooLong, match="longer than 1"):
        with_references(t["buyer"], ["b_id"], [ChildKeys("sale", t["sale"], ("x_buyer",), ("x_no",))], max_array_len=1)
    ok = with_references(t["buyer"], ["b_id"], [ChildKeys("sale", t["sale"], ("x_buyer",), ("x_no",))], max_array_len=2)
    assert sorted(len(r["sale"]) for r in ok.collect()) == [0, 1, 2]


def test_embed_dispatches_on_shape(spark):
    from docweave.functions.documents import to_object
    from docweave.operators.embedding import embed_array, embed_pairs

    t = tables(spark)
    towns = t["town"].withColumn("document", to_object(t["town"]))
    pairs = embed_pairs(t["zone"], ["z_id"], towns, ["t_zone"], "town")
    arrays = embed_array(t["zone"], ["z_id"], towns, ["t_zone"], "town", sort_by=["t_zone"])
    assert pairs.count() == 2 and arrays.count() == 2
    assert sorted(len(r["document"]["TOWN"]) for r in arrays.collect()) == [0, 2]


def test_key_case_preserve_keeps_stored_names(spark):
    from docweave.operators.references import ChildKeys, with_references

    t = tables(spark)
    docs = with_references(t["buyer"], ["b_id"], [ChildKeys("sale", t["sale"], ("x_buyer",), ("x_buyer", "x_no"))], key_case="preserve")
    text = {r["b_id"]: r["j"] for r in docs.selectExpr("b_id", "to_json(document) AS j").collect()}
    assert canonical(text[100]) == canonical('{"b_id":100,"b_town":10,"b_note":"vip","sale":[{"x_buyer":100,"x_no":1},{"x_buyer":100,"x_no":2}]}')


def test_large_override_forces_reference(spark):
    classes = {r["table_name"]: (r["strategy"], r["row_count"]) for r in M.classify(tables(spark), catalog(spark), 3, {"zone": "large"}).collect()}
    assert classes["zone"] == ("reference", 2)
    assert classes["town"][0] == "embed_root"
