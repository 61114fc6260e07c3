"""Properties of reference documents on random small tables, against brute force."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docweave.operators.references import ChildKeys, with_references

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
parents = st.lists(st.tuples(keys, st.text(alphabet="ab\"\\é\n", max_size=3)), min_size=0, max_size=12)
children = st.lists(st.tuples(st.integers(min_value=0, max_value=30), keys), min_size=0, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parent_rows=parents, child_rows=children, partitions=st.integers(min_value=1, max_value=5))
def test_reference_arrays(spark, parent_rows, child_rows, partitions):
    parent = spark.createDataFrame(parent_rows, "p_id int, p_note string").repartition(partitions)
    child = spark.createDataFrame(child_rows, "c_id int, c_parent int").repartition(partitions)
    docs = with_references(parent, ["p_id"], [ChildKeys("child", child, ("c_parent",), ("c_id",))]).collect()

    expected = defaultdict(list)
    for c_id, c_parent in child_rows:
        if c_parent is not None:
            expected[c_parent].append(c_id)
    assert len(docs) == len(parent_rows)
    got = sorted((r["p_id"] is None, r["p_id"] or 0, r["p_note"], tuple(r["child"])) for r in docs)
    want = sorted(
        (p is None, p or 0, note, tuple(sorted(expected[p])) if p is not None else ()) for p, note in parent_rows
    )
    assert got == want
