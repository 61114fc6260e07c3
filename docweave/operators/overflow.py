"""Key arrays of bounded length: what a hot parent has too many of goes to numbered overflow documents.

Nothing gathers all keys of one parent. Children are sorted over the whole
cluster by parent and key, so a hot parent's keys lie in several neighbouring
partitions. Each key's rank is its place in its partition plus what the
partitions before hold of the same parent. Ranks are then cut into parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.documents import all_not_null, field_name, renamed_type, to_document
from docweave.operators.references import ChildKeys, with_references
from docweave.sources.collections import write_collection


def with_parts(spec: ChildKeys, length: int, path: str) -> DataFrame:
    """The child's key columns with ``part``: 0 for the first ``length`` keys of a parent, 1 for the next, and so on.

    The sorted keys are stored below ``path``, so that ranks stay the same if a task runs again.
    """
    parent = list(spec.fk_columns)
    columns = list(dict.fromkeys([*parent, *spec.elements]))
    order = [*parent, *spec.elements]
    keys = spec.child.where(all_not_null(parent)).select(columns)
    ordered = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = write_collection(ordered.select("*", F.spark_partition_id().alias("__piece"), F.monotonically_increasing_id().alias("__at")), path)
    pieces = placed.groupBy(*parent, "__piece").agg(F.min("__at").alias("__start"), F.count("*").alias("__n"))
    earlier = Window.partitionBy(*parent).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    rank = F.col("__at") - F.col("__start") + F.col("__before")
    return placed.join(pieces, [*parent, "__piece"]).select(*columns, F.floor(rank / length).cast("int").alias("part"))


def overflow_documents(parent: DataFrame, parent_key: Sequence[str], children: Sequence[ChildKeys], length: int, path: str) -> DataFrame:
    """``field, part, document`` JSON texts: one main document per parent row, and each key's overflow documents once.

    A main document (part 0, ``field`` NULL) has the first ``length`` keys of every array. An overflow document has
    the parent's key, PART and one further run of one array.
    """
    parts = {spec: with_parts(spec, length, f"{path}/{i}") for i, spec in enumerate(children)}
    first = [ChildKeys(s.name, df.where("part = 0"), s.fk_columns, s.elements, field=s.field) for s, df in parts.items()]
    text = F.to_json("document", {"ignoreNullFields": "true"}).alias("json_data")
    out = with_references(parent, parent_key, first).select(F.lit(None).cast("string").alias("field"), F.lit(0).alias("part"), text)
    known = parent.select(*parent_key).distinct()
    for spec, df in parts.items():
        name = field_name(spec.field or spec.name)
        element = F.struct(*spec.elements) if spec.objects else F.col(spec.elements[0])
        key = [F.col(c).alias(k) for c, k in zip(spec.fk_columns, parent_key)]
        runs = df.where("part > 0").groupBy(*key, "part").agg(F.sort_array(F.collect_list(element)).alias("run")).join(known, list(parent_key), "left_semi")
        fields = [F.col(k).alias(field_name(k)) for k in parent_key]
        document = to_document([*fields, F.col("part").alias("PART"), F.col("run").cast(renamed_type(runs.schema["run"].dataType)).alias(name)])
        out = out.unionByName(runs.withColumn("document", document).select(F.lit(name).alias("field"), "part", text))
    return out
