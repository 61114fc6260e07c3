-- One row per declared key: NULL key rows and repeated key values for primary keys, orphan rows for foreign keys.
, primary_values AS (
    SELECT 'PK_ACCOUNT' AS c, 'ACCOUNT' AS t, ac_accountkey AS k1, 0::BIGINT AS k2 FROM account
    UNION ALL SELECT 'PK_AREA', 'AREA', ar_areakey, 0 FROM area
    UNION ALL SELECT 'PK_COUNTRY', 'COUNTRY', co_countrykey, 0 FROM country
    UNION ALL SELECT 'PK_ORDER_LINE', 'ORDER_LINE', ol_orderkey, ol_linenumber FROM order_line
    UNION ALL SELECT 'PK_PRODUCT', 'PRODUCT', pd_productkey, 0 FROM product
    UNION ALL SELECT 'PK_PROVIDER', 'PROVIDER', pr_providerkey, 0 FROM provider
    UNION ALL SELECT 'PK_PURCHASE_ORDER', 'PURCHASE_ORDER', po_orderkey, 0 FROM purchase_order
    UNION ALL SELECT 'PK_STAFF', 'STAFF', st_staffkey, 0 FROM staff
    UNION ALL SELECT 'PK_SUPPLY_OFFER', 'SUPPLY_OFFER', so_productkey, so_providerkey FROM supply_offer
),
primary_stats AS (
    SELECT
        c, t,
        count(*) FILTER (WHERE k1 IS NULL OR k2 IS NULL) AS null_rows,
        (SELECT count(*) FROM (
            SELECT 1 FROM primary_values v WHERE v.c = pv.c AND v.k1 IS NOT NULL AND v.k2 IS NOT NULL
            GROUP BY v.k1, v.k2 HAVING count(*) >= 2)) AS duplicate_keys
    FROM primary_values pv
    GROUP BY c, t
),
foreign_tables AS (
    SELECT * FROM (VALUES
        ('FK_ACCOUNT_COUNTRY', 'ACCOUNT'), ('FK_COUNTRY_AREA', 'COUNTRY'), ('FK_LINE_OFFER', 'ORDER_LINE'),
        ('FK_LINE_ORDER', 'ORDER_LINE'), ('FK_OFFER_PRODUCT', 'SUPPLY_OFFER'), ('FK_OFFER_PROVIDER', 'SUPPLY_OFFER'),
        ('FK_ORDER_ACCOUNT', 'PURCHASE_ORDER'), ('FK_ORDER_CLERK', 'PURCHASE_ORDER'), ('FK_PROVIDER_CONTACT', 'PROVIDER'),
        ('FK_PROVIDER_COUNTRY', 'PROVIDER'), ('FK_STAFF_MANAGER', 'STAFF'), ('FK_STAFF_PROVIDER', 'STAFF')
    ) AS f(c, t)
)
SELECT c AS constraint_name, t AS table_name, 'PRIMARY KEY' AS constraint_type,
       null_rows::BIGINT AS null_rows, duplicate_keys::BIGINT AS duplicate_keys, 0::BIGINT AS orphan_rows,
       (null_rows + duplicate_keys)::BIGINT AS violations
FROM primary_stats
UNION ALL
SELECT f.c, f.t, 'FOREIGN KEY',
       (SELECT count(*) FROM child ch WHERE ch.c = f.c AND (ch.k1 IS NULL OR ch.k2 IS NULL))::BIGINT,
       0::BIGINT,
       (SELECT coalesce(sum(children), 0) FROM child_keys ck WHERE ck.c = f.c AND NOT EXISTS (
           SELECT 1 FROM parent_keys pk WHERE pk.c = ck.c AND pk.k1 = ck.k1 AND pk.k2 = ck.k2))::BIGINT,
       (SELECT coalesce(sum(children), 0) FROM child_keys ck WHERE ck.c = f.c AND NOT EXISTS (
           SELECT 1 FROM parent_keys pk WHERE pk.c = ck.c AND pk.k1 = ck.k1 AND pk.k2 = ck.k2))::BIGINT
FROM foreign_tables f
