-- Foreign-key values of the order-entry schema, one row per stored child or parent row and foreign key.
-- k2 is 0 for one-column keys; n is the number of key parts; ck is the child's primary key as text.
WITH child AS (
    SELECT 'FK_ACCOUNT_COUNTRY' AS c, 1 AS n, ac_countrykey AS k1, 0::BIGINT AS k2, ac_accountkey::VARCHAR AS ck FROM account
    UNION ALL SELECT 'FK_COUNTRY_AREA', 1, co_areakey, 0, co_countrykey::VARCHAR FROM country
    UNION ALL SELECT 'FK_LINE_OFFER', 2, ol_productkey, ol_providerkey, ol_orderkey::VARCHAR || '|' || ol_linenumber::VARCHAR FROM order_line
    UNION ALL SELECT 'FK_LINE_ORDER', 1, ol_orderkey, 0, ol_orderkey::VARCHAR || '|' || ol_linenumber::VARCHAR FROM order_line
    UNION ALL SELECT 'FK_OFFER_PRODUCT', 1, so_productkey, 0, so_productkey::VARCHAR || '|' || so_providerkey::VARCHAR FROM supply_offer
    UNION ALL SELECT 'FK_OFFER_PROVIDER', 1, so_providerkey, 0, so_productkey::VARCHAR || '|' || so_providerkey::VARCHAR FROM supply_offer
    UNION ALL SELECT 'FK_ORDER_ACCOUNT', 1, po_accountkey, 0, po_orderkey::VARCHAR FROM purchase_order
    UNION ALL SELECT 'FK_ORDER_CLERK', 1, po_clerkkey, 0, po_orderkey::VARCHAR FROM purchase_order
    UNION ALL SELECT 'FK_PROVIDER_CONTACT', 1, pr_contactstaffkey, 0, pr_providerkey::VARCHAR FROM provider
    UNION ALL SELECT 'FK_PROVIDER_COUNTRY', 1, pr_countrykey, 0, pr_providerkey::VARCHAR FROM provider
    UNION ALL SELECT 'FK_STAFF_MANAGER', 1, st_managerkey, 0, st_staffkey::VARCHAR FROM staff
    UNION ALL SELECT 'FK_STAFF_PROVIDER', 1, st_providerkey, 0, st_staffkey::VARCHAR FROM staff
),
parent AS (
    SELECT 'FK_ACCOUNT_COUNTRY' AS c, 1 AS n, co_countrykey AS k1, 0::BIGINT AS k2 FROM country
    UNION ALL SELECT 'FK_COUNTRY_AREA', 1, ar_areakey, 0 FROM area
    UNION ALL SELECT 'FK_LINE_OFFER', 2, so_productkey, so_providerkey FROM supply_offer
    UNION ALL SELECT 'FK_LINE_ORDER', 1, po_orderkey, 0 FROM purchase_order
    UNION ALL SELECT 'FK_OFFER_PRODUCT', 1, pd_productkey, 0 FROM product
    UNION ALL SELECT 'FK_OFFER_PROVIDER', 1, pr_providerkey, 0 FROM provider
    UNION ALL SELECT 'FK_ORDER_ACCOUNT', 1, ac_accountkey, 0 FROM account
    UNION ALL SELECT 'FK_ORDER_CLERK', 1, st_staffkey, 0 FROM staff
    UNION ALL SELECT 'FK_PROVIDER_CONTACT', 1, st_staffkey, 0 FROM staff
    UNION ALL SELECT 'FK_PROVIDER_COUNTRY', 1, co_countrykey, 0 FROM country
    UNION ALL SELECT 'FK_STAFF_MANAGER', 1, st_staffkey, 0 FROM staff
    UNION ALL SELECT 'FK_STAFF_PROVIDER', 1, pr_providerkey, 0 FROM provider
),
parent_keys AS (
    SELECT c, k1, k2, count(*) AS parents FROM parent WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY c, k1, k2
),
child_keys AS (
    SELECT c, n, k1, k2, count(*) AS children FROM child WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY c, n, k1, k2
)
