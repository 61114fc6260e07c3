"""Column expressions that turn rows into documents.

A document is a Spark struct whose field names are the row's column names in
upper case (or as stored, with ``key_case="preserve"``). It stays typed until
the last step, where ``to_json`` writes it with NULL fields left out, decimals
as JSON numbers and dates as ``YYYY-MM-DD``. Everything here is a built-in
expression, so document building stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "true"}


def field_name(column: str, key_case: str = "upper") -> str:
    if key_case == "upper":
        return column.upper()
    if key_case == "preserve":
        return column
    raise ValueError(f"key_case must be 'upper' or 'preserve', not {key_case!r}")


def renamed_type(data_type: T.DataType, key_case: str = "upper") -> T.DataType:
    """The same type with every struct field renamed by ``key_case``."""
    if isinstance(data_type, T.StructType):
        return T.StructType(
            [
                T.StructField(field_name(f.name, key_case), renamed_type(f.dataType, key_case), f.nullable)
                for f in data_type.fields
            ]
        )
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(renamed_type(data_type.elementType, key_case), data_type.containsNull)
    if isinstance(data_type, T.MapType):
        return T.MapType(data_type.keyType, renamed_type(data_type.valueType, key_case), data_type.valueContainsNull)
    return data_type


def document_field(df: DataFrame, column: str, key_case: str = "upper", name: str | None = None) -> Column:
    """One document field from a column, nested names renamed as well."""
    data_type = df.schema[column].dataType
    expr = F.col(column)
    renamed = renamed_type(data_type, key_case)
    if renamed != data_type:
        expr = expr.cast(renamed)
    return expr.alias(name if name is not None else field_name(column, key_case))


def row_fields(df: DataFrame, columns: Sequence[str] | None = None, key_case: str = "upper") -> list[Column]:
    """Fields for the row's columns, in table order unless ``columns`` is given."""
    return [document_field(df, c, key_case) for c in (columns if columns is not None else df.columns)]


def to_document(fields: Iterable[Column]) -> Column:
    return F.struct(*fields)


def to_object(df: DataFrame, columns: Sequence[str] | None = None, key_case: str = "upper") -> Column:
    """A document struct of the whole row, or of the named columns in the given order."""
    return to_document(row_fields(df, columns, key_case))


def to_json_text(document: Column) -> Column:
    """Compact JSON text of a document struct, NULL fields left out."""
    return F.to_json(document, JSON_OPTIONS)


def add_field(docs: DataFrame, name: str, value: Column, document: str = "document") -> DataFrame:
    """Add ``name`` to each document; a name already present (ignoring case) is an error."""
    present = {f.name.lower() for f in docs.schema[document].dataType.fields}
    if name.lower() in present:
        raise ValueError(f"document already has a field {name!r}")
    return docs.withColumn(document, F.col(document).withField(name, value))


def serialize(docs: DataFrame, as_variant: bool = False, document: str = "document", column: str = "json_data") -> DataFrame:
    """Replace the typed document by its JSON text, or by a variant holding the same object."""
    text = to_json_text(F.col(document))
    return docs.withColumn(column, F.parse_json(text) if as_variant else text).drop(document)


def key_text(columns: Sequence[str | Column], null_as_empty: bool = False) -> Column:
    """Key parts as decimal text joined by ``|``.

    ``concat_ws`` would skip NULL parts and shift the others, so NULL parts are
    either written as empty text or make the whole key NULL.
    """
    parts = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        parts.append(F.coalesce(text, F.lit("")) if null_as_empty else text)
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws("|", *parts) if null_as_empty else F.concat(*[p for pair in _joined(parts) for p in pair])


def _joined(parts: list[Column]):
    for i, p in enumerate(parts):
        yield (p,) if i == 0 else (F.lit("|"), p)


def all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns: Sequence[str]) -> Column:
    return ~all_not_null(columns)
