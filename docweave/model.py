"""Key model: the primary and foreign keys that decide every document shape.

Keys come from a catalog with one row per key column (constraint name, type,
table, column, 1-based position, referenced table and column). The catalog is
schema metadata, a few rows per table, so it is collected once on the driver
and turned into plain dataclasses that plan the Spark jobs. Table data never
passes through here.

Table and column names are compared ignoring case and stored in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

PRIMARY = "PRIMARY KEY"
FOREIGN = "FOREIGN KEY"


@dataclass(frozen=True)
class PrimaryKey:
    name: str
    table: str
    columns: tuple[str, ...]
    catalog_table: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``table(columns)`` to ``ref_table(ref_columns)``.

    Columns are paired by position in the key. ``field`` names the relationship
    in the parent's documents, by default after the child table.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]
    catalog_table: str | None = None
    field: str | None = None

    @property
    def document_field(self) -> str:
        return self.field or self.table

    @property
    def self_reference(self) -> bool:
        return self.table == self.ref_table


@dataclass(frozen=True)
class CatalogRow:
    constraint_name: str
    constraint_type: str
    table_name: str
    column_name: str
    key_sequence: int
    ref_table_name: str | None
    ref_column_name: str | None


def _low(value: str | None) -> str | None:
    return None if value is None else value.strip().lower()


@dataclass(frozen=True)
class KeyModel:
    primary_keys: Mapping[str, PrimaryKey] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    rows: tuple[CatalogRow, ...] = ()

    # -- construction -------------------------------------------------
    @classmethod
    def from_rows(cls, rows: Iterable[CatalogRow]) -> KeyModel:
        rows = tuple(rows)
        grouped: dict[str, list[CatalogRow]] = {}
        for row in rows:
            grouped.setdefault(row.constraint_name, []).append(row)
        pks: dict[str, PrimaryKey] = {}
        fks: list[ForeignKey] = []
        for name in sorted(grouped):
            parts = sorted(grouped[name], key=lambda r: r.key_sequence)
            # Copies of one key column (same name and position) count once.
            seen: dict[int, CatalogRow] = {}
            for part in parts:
                seen.setdefault(part.key_sequence, part)
            parts = [seen[k] for k in sorted(seen)]
            table = _low(parts[0].table_name)
            kind = parts[0].constraint_type.strip().upper()
            columns = tuple(_low(p.column_name) for p in parts)
            if kind == PRIMARY:
                pks[table] = PrimaryKey(name, table, columns, parts[0].table_name)
            elif kind == FOREIGN:
                fks.append(
                    ForeignKey(
                        name,
                        table,
                        columns,
                        _low(parts[0].ref_table_name),
                        tuple(_low(p.ref_column_name) for p in parts),
                        parts[0].table_name,
                    )
                )
        return cls(pks, tuple(fks), rows)

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> KeyModel:
        """Read a key catalog DataFrame (``kc_*`` columns, any name case)."""
        cols = {c.lower(): c for c in catalog.columns}

        def pick(*names: str) -> str:
            for n in names:
                if n in cols:
                    return cols[n]
            raise KeyError(f"key catalog lacks a column among {names}")

        selected = catalog.select(
            pick("kc_constraint_name", "constraint_name"),
            pick("kc_constraint_type", "constraint_type"),
            pick("kc_table_name", "table_name"),
            pick("kc_column_name", "column_name"),
            pick("kc_key_sequence", "key_sequence"),
            pick("kc_ref_table_name", "ref_table_name"),
            pick("kc_ref_column_name", "ref_column_name"),
        )
        rows = [CatalogRow(*(r[i] for i in range(7))) for r in selected.collect()]
        return cls.from_rows(rows)

    def with_fields(self, names: Mapping[str, str]) -> KeyModel:
        """The same keys, with the document fields that ``names`` gives to foreign keys."""
        return replace(self, foreign_keys=tuple(replace(fk, field=names.get(fk.name, fk.field)) for fk in self.foreign_keys))

    # -- queries ------------------------------------------------------
    def tables(self) -> list[str]:
        names = set(self.primary_keys)
        for fk in self.foreign_keys:
            names.add(fk.table)
            names.add(fk.ref_table)
        return sorted(names)

    def parents(self) -> set[str]:
        return {fk.ref_table for fk in self.foreign_keys}

    def referencing(self, parent: str) -> list[ForeignKey]:
        """Foreign keys that point at ``parent``, in constraint-name order."""
        return [fk for fk in self.foreign_keys if fk.ref_table == parent]

    def outgoing(self, child: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.table == child]

    def foreign_key(self, name: str) -> ForeignKey:
        for fk in self.foreign_keys:
            if fk.name == name:
                return fk
        raise KeyError(name)

    def cyclic_edges(self) -> set[str]:
        """Names of foreign keys whose edge lies on a directed cycle."""
        reach = {t: set() for t in self.tables()}
        for fk in self.foreign_keys:
            reach[fk.table].add(fk.ref_table)
        changed = True
        while changed:
            changed = False
            for t in reach:
                extra = set().union(*(reach[u] for u in reach[t])) - reach[t]
                if extra:
                    reach[t] |= extra
                    changed = True
        return {fk.name for fk in self.foreign_keys if fk.table in reach[fk.ref_table] or fk.self_reference}


def resolve_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Map catalog column names to the DataFrame's own names, ignoring case."""
    lookup = {c.lower(): c for c in df.columns}
    out = []
    for n in names:
        if n.lower() not in lookup:
            raise KeyError(f"column {n!r} not in {df.columns}")
        out.append(lookup[n.lower()])
    return out
