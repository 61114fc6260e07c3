"""Typed loading against declared limits.

A rule is broken when a string is longer than its declared length (Unicode
code points of the stored value, no trimming) or a NOT NULL column is NULL.
Each row's broken rules are computed once, as an array, in a single
projection; the per-rule listing explodes that array and the per-table
verdict sums over it, so both are one scan.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.documents import key_text
from docweave.limits import DECLARED_TYPES, MAX_LENGTH, PRIMARY_KEYS, not_null_columns
from docweave.sqlfiles import load

# DuckDB statements of the rule listing and of the whole-table load verdicts.
DECLARED_RULE_BREAKS_SQL = load(__package__, "declared_rule_breaks.sql")
TABLE_LOAD_VERDICTS_SQL = load(__package__, "table_load_verdicts.sql")

BROKEN = T.ArrayType(
    T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("rule", T.StringType()),
            T.StructField("value_length", T.IntegerType()),
        ]
    )
)


def broken_rules(table: str, df: DataFrame) -> Column:
    """Array of ``{column_name, rule, value_length}`` for the rules a row breaks."""
    checks = []
    for column in not_null_columns(table):
        checks.append(
            F.when(
                F.col(column).isNull(),
                F.struct(F.lit(column).alias("column_name"), F.lit("null").alias("rule"), F.lit(None).cast("int").alias("value_length")),
            )
        )
    for column, limit in MAX_LENGTH.get(table, {}).items():
        length = F.char_length(F.col(column))
        checks.append(
            F.when(
                length > limit,
                F.struct(F.lit(column).alias("column_name"), F.lit("too_long").alias("rule"), length.cast("int").alias("value_length")),
            )
        )
    if not checks:
        return F.array().cast(BROKEN)
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def typed(table: str, df: DataFrame) -> DataFrame:
    """Columns cast to their declared types, in table order."""
    types = DECLARED_TYPES[table]
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def with_broken(table: str, df: DataFrame) -> DataFrame:
    return df.withColumn("__broken", broken_rules(table, df))


def rule_listing(table: str, df: DataFrame, broken: str = "__broken") -> DataFrame:
    """One row per (row, broken rule) of rows that carry their broken rules in ``broken``."""
    return df.select(
        F.lit(table).alias("table_name"),
        key_text(list(PRIMARY_KEYS[table]), null_as_empty=True).alias("row_key"),
        F.explode(broken).alias("b"),
    ).select("table_name", "row_key", "b.column_name", "b.rule", "b.value_length")


def load_verdict(table: str, df: DataFrame) -> DataFrame:
    """One row: ``rows_read`` and ``violations`` (rows breaking at least one rule)."""
    return with_broken(table, df).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.size("__broken") > 0, F.lit(1))).alias("violations"),
    )


class RuleBroken(ValueError):
    pass


def load_table(df: DataFrame, table: str, by_position: bool = False) -> DataFrame:
    """The source as the declared table: declared names and types, every rule enforced.

    With ``by_position`` the source's columns are matched to the declared
    columns in order, whatever their names. Any row that breaks a declared
    length or NOT NULL rule makes the write or action fail, so the table
    loads whole or not at all.
    """
    declared = list(DECLARED_TYPES[table])
    if by_position:
        if len(df.columns) != len(declared):
            raise RuleBroken(f"{table}: {len(df.columns)} source columns for {len(declared)} declared")
        df = df.select(*[F.col(src).alias(dst) for src, dst in zip(df.columns, declared)])
    typed_rows = typed(table, df.select(*declared))
    broken = broken_rules(table, typed_rows)
    message = F.concat(
        F.lit(f"{table}: row breaks "),
        F.concat_ws(", ", F.transform(broken, lambda b: F.concat(b["column_name"], F.lit(" "), b["rule"]))),
    )
    # The guard is NULL for a clean row and raises for any other.
    return typed_rows.where(F.when(F.size(broken) > 0, F.raise_error(message)).isNull())
