-- Per keyed table: rows read, rows breaking a declared rule, and whether the table loads whole or fails whole.
WITH verdicts AS (
    SELECT 'area' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (ar_areakey IS NULL) OR (length(ar_name) > 25) OR (length(ar_comment) > 152))::BIGINT AS violations FROM area
    UNION ALL
    SELECT 'country' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (co_countrykey IS NULL) OR (length(co_name) > 25) OR (length(co_comment) > 152))::BIGINT AS violations FROM country
    UNION ALL
    SELECT 'account' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (ac_accountkey IS NULL) OR (length(ac_name) > 25) OR (length(ac_address) > 40) OR (length(ac_phone) > 15) OR (length(ac_mktsegment) > 10) OR (length(ac_comment) > 117))::BIGINT AS violations FROM account
    UNION ALL
    SELECT 'provider' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (pr_providerkey IS NULL) OR (pr_name IS NULL) OR (pr_address IS NULL) OR (pr_countrykey IS NULL) OR (pr_phone IS NULL) OR (pr_acctbal IS NULL) OR (pr_comment IS NULL) OR (length(pr_name) > 25) OR (length(pr_address) > 40) OR (length(pr_phone) > 15) OR (length(pr_comment) > 101))::BIGINT AS violations FROM provider
    UNION ALL
    SELECT 'product' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (pd_productkey IS NULL) OR (pd_name IS NULL) OR (pd_mfgr IS NULL) OR (pd_brand IS NULL) OR (pd_type IS NULL) OR (pd_size IS NULL) OR (pd_container IS NULL) OR (pd_retailprice IS NULL) OR (pd_comment IS NULL) OR (length(pd_name) > 55) OR (length(pd_mfgr) > 25) OR (length(pd_brand) > 10) OR (length(pd_type) > 25) OR (length(pd_container) > 10) OR (length(pd_comment) > 23))::BIGINT AS violations FROM product
    UNION ALL
    SELECT 'supply_offer' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (so_productkey IS NULL) OR (so_providerkey IS NULL) OR (so_availqty IS NULL) OR (so_supplycost IS NULL) OR (so_comment IS NULL) OR (length(so_comment) > 199))::BIGINT AS violations FROM supply_offer
    UNION ALL
    SELECT 'purchase_order' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (po_orderkey IS NULL) OR (length(po_orderstatus) > 1) OR (length(po_orderpriority) > 15) OR (length(po_comment) > 79))::BIGINT AS violations FROM purchase_order
    UNION ALL
    SELECT 'order_line' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (ol_orderkey IS NULL) OR (ol_linenumber IS NULL) OR (ol_providerkey IS NULL) OR (length(ol_returnflag) > 1) OR (length(ol_linestatus) > 1) OR (length(ol_shipinstruct) > 25) OR (length(ol_shipmode) > 10) OR (length(ol_comment) > 44))::BIGINT AS violations FROM order_line
    UNION ALL
    SELECT 'staff' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE (st_staffkey IS NULL) OR (length(st_name) > 25) OR (length(st_title) > 25))::BIGINT AS violations FROM staff
)
SELECT table_name, rows_read, violations,
    CASE WHEN violations = 0 THEN rows_read ELSE 0 END::BIGINT AS rows_loaded,
    CASE WHEN violations = 0 THEN 'loaded' ELSE 'failed' END AS status
FROM verdicts
