"""A small hand-worked schema: zones, towns, buyers, shops and sales.

zone <- town <- buyer <- sale, and town <- shop. Shop 201 names a town that
does not exist, buyer 102 has no town, and zone 2 has no towns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG = [
    ("PK_ZONE", "PRIMARY KEY", "ZONE", "Z_ID", 1, None, None),
    ("PK_TOWN", "PRIMARY KEY", "TOWN", "T_ID", 1, None, None),
    ("PK_BUYER", "PRIMARY KEY", "BUYER", "B_ID", 1, None, None),
    ("PK_SHOP", "PRIMARY KEY", "SHOP", "S_ID", 1, None, None),
    ("PK_SALE", "PRIMARY KEY", "SALE", "X_BUYER", 1, None, None),
    ("PK_SALE", "PRIMARY KEY", "SALE", "X_NO", 2, None, None),
    ("FK_TOWN_ZONE", "FOREIGN KEY", "TOWN", "T_ZONE", 1, "ZONE", "Z_ID"),
    ("FK_BUYER_TOWN", "FOREIGN KEY", "BUYER", "B_TOWN", 1, "TOWN", "T_ID"),
    ("FK_SHOP_TOWN", "FOREIGN KEY", "SHOP", "S_TOWN", 1, "TOWN", "T_ID"),
    ("FK_SALE_BUYER", "FOREIGN KEY", "SALE", "X_BUYER", 1, "BUYER", "B_ID"),
]
CATALOG_SCHEMA = (
    "kc_constraint_name string, kc_constraint_type string, kc_table_name string, kc_column_name string, "
    "kc_key_sequence bigint, kc_ref_table_name string, kc_ref_column_name string"
)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "zone": spark.createDataFrame([(1, "north"), (2, "south")], "z_id int, z_name string"),
        "town": spark.createDataFrame([(10, 1), (11, 1)], "t_id int, t_zone int"),
        "buyer": spark.createDataFrame([(100, 10, "vip"), (101, 10, None), (102, None, "new")], "b_id int, b_town int, b_note string"),
        "shop": spark.createDataFrame([(200, 10), (201, 99)], "s_id int, s_town int"),
        "sale": spark.createDataFrame([(100, 2), (100, 1), (102, 1)], "x_buyer int, x_no int"),
    }


def catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CATALOG, CATALOG_SCHEMA)


ZONE_PAIRS = [
    '{"Z_ID":1,"Z_NAME":"north","TOWN":{"T_ID":10,"T_ZONE":1,"BUYER":[100,101],"SHOP":[200]}}',
    '{"Z_ID":1,"Z_NAME":"north","TOWN":{"T_ID":11,"T_ZONE":1,"BUYER":[],"SHOP":[]}}',
]
ZONE_ARRAY = [
    '{"Z_ID":1,"Z_NAME":"north","TOWN":[{"T_ID":10,"T_ZONE":1,"BUYER":[100,101],"SHOP":[200]},{"T_ID":11,"T_ZONE":1,"BUYER":[],"SHOP":[]}]}',
    '{"Z_ID":2,"Z_NAME":"south","TOWN":[]}',
]
BUYERS = [
    '{"B_ID":100,"B_TOWN":10,"B_NOTE":"vip","SALE":[{"X_BUYER":100,"X_NO":1},{"X_BUYER":100,"X_NO":2}]}',
    '{"B_ID":101,"B_TOWN":10,"SALE":[]}',
    '{"B_ID":102,"B_NOTE":"new","SALE":[{"X_BUYER":102,"X_NO":1}]}',
]
SHOPS = ['{"S_ID":200,"S_TOWN":10}', '{"S_ID":201,"S_TOWN":99}']
