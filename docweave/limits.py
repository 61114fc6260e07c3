"""Declared column limits and NOT NULL rules of the order-entry schema.

``MAX_LENGTH`` is the declared maximum length of each string column, in
Unicode code points of the stored value, spaces included. ``NOT_NULL`` lists
the declared NOT NULL columns besides primary-key columns, which are always
NOT NULL. ``DECLARED_TYPES`` gives each column's declared Spark type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared maximum lengths: table -> column -> characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "area": {"ar_name": 25, "ar_comment": 152},
    "country": {"co_name": 25, "co_comment": 152},
    "account": {"ac_name": 25, "ac_address": 40, "ac_phone": 15, "ac_mktsegment": 10, "ac_comment": 117},
    "provider": {"pr_name": 25, "pr_address": 40, "pr_phone": 15, "pr_comment": 101},
    "product": {"pd_name": 55, "pd_mfgr": 25, "pd_brand": 10, "pd_type": 25, "pd_container": 10, "pd_comment": 23},
    "supply_offer": {"so_comment": 199},
    "purchase_order": {"po_orderstatus": 1, "po_orderpriority": 15, "po_comment": 79},
    "order_line": {"ol_returnflag": 1, "ol_linestatus": 1, "ol_shipinstruct": 25, "ol_shipmode": 10, "ol_comment": 44},
    "staff": {"st_name": 25, "st_title": 25},
}

# Declared NOT NULL columns beyond the primary keys: every provider column but
# the contact, every product and supply_offer column, and ol_providerkey.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "provider": (
        "pr_providerkey",
        "pr_name",
        "pr_address",
        "pr_countrykey",
        "pr_phone",
        "pr_acctbal",
        "pr_comment",
    ),
    "product": (
        "pd_productkey",
        "pd_name",
        "pd_mfgr",
        "pd_brand",
        "pd_type",
        "pd_size",
        "pd_container",
        "pd_retailprice",
        "pd_comment",
    ),
    "supply_offer": ("so_productkey", "so_providerkey", "so_availqty", "so_supplycost", "so_comment"),
    "order_line": ("ol_providerkey",),
}

# Primary keys, in key order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "area": ("ar_areakey",),
    "country": ("co_countrykey",),
    "account": ("ac_accountkey",),
    "provider": ("pr_providerkey",),
    "product": ("pd_productkey",),
    "supply_offer": ("so_productkey", "so_providerkey"),
    "purchase_order": ("po_orderkey",),
    "order_line": ("ol_orderkey", "ol_linenumber"),
    "staff": ("st_staffkey",),
}

MONEY = "decimal(15,2)"

# Declared column types, in table order.
DECLARED_TYPES: dict[str, dict[str, str]] = {
    "area": {"ar_areakey": "bigint", "ar_name": "string", "ar_comment": "string"},
    "country": {"co_countrykey": "bigint", "co_name": "string", "co_areakey": "bigint", "co_comment": "string"},
    "account": {
        "ac_accountkey": "bigint",
        "ac_name": "string",
        "ac_address": "string",
        "ac_countrykey": "bigint",
        "ac_phone": "string",
        "ac_acctbal": MONEY,
        "ac_mktsegment": "string",
        "ac_comment": "string",
    },
    "provider": {
        "pr_providerkey": "bigint",
        "pr_name": "string",
        "pr_address": "string",
        "pr_countrykey": "bigint",
        "pr_phone": "string",
        "pr_acctbal": MONEY,
        "pr_comment": "string",
        "pr_contactstaffkey": "bigint",
    },
    "product": {
        "pd_productkey": "bigint",
        "pd_name": "string",
        "pd_mfgr": "string",
        "pd_brand": "string",
        "pd_type": "string",
        "pd_size": "bigint",
        "pd_container": "string",
        "pd_retailprice": MONEY,
        "pd_comment": "string",
    },
    "supply_offer": {
        "so_productkey": "bigint",
        "so_providerkey": "bigint",
        "so_availqty": "bigint",
        "so_supplycost": MONEY,
        "so_comment": "string",
    },
    "purchase_order": {
        "po_orderkey": "bigint",
        "po_accountkey": "bigint",
        "po_orderstatus": "string",
        "po_totalprice": MONEY,
        "po_orderdate": "date",
        "po_orderpriority": "string",
        "po_clerkkey": "bigint",
        "po_shippriority": "bigint",
        "po_comment": "string",
    },
    "order_line": {
        "ol_orderkey": "bigint",
        "ol_productkey": "bigint",
        "ol_providerkey": "bigint",
        "ol_linenumber": "bigint",
        "ol_quantity": MONEY,
        "ol_extendedprice": MONEY,
        "ol_discount": MONEY,
        "ol_tax": MONEY,
        "ol_returnflag": "string",
        "ol_linestatus": "string",
        "ol_shipdate": "date",
        "ol_commitdate": "date",
        "ol_receiptdate": "date",
        "ol_shipinstruct": "string",
        "ol_shipmode": "string",
        "ol_comment": "string",
    },
    "staff": {
        "st_staffkey": "bigint",
        "st_name": "string",
        "st_title": "string",
        "st_managerkey": "bigint",
        "st_providerkey": "bigint",
        "st_hiredate": "date",
    },
}


def not_null_columns(table: str) -> tuple[str, ...]:
    """Declared NOT NULL columns of a table, primary key first, without repeats."""
    out = list(PRIMARY_KEYS.get(table, ()))
    for c in NOT_NULL.get(table, ()):
        if c not in out:
            out.append(c)
    return tuple(out)


def declared_schemas() -> dict[str, T.StructType]:
    return {table: T.StructType.fromDDL(", ".join(f"{c} {kind}" for c, kind in columns.items())) for table, columns in DECLARED_TYPES.items()}
