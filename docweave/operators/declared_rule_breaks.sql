-- One row per stored row and broken rule: a NULL in a NOT NULL column or a string over its declared length.
SELECT 'area' AS table_name, coalesce(ar_areakey::VARCHAR, '') AS row_key, 'ar_areakey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM area WHERE ar_areakey IS NULL
UNION ALL
SELECT 'area' AS table_name, coalesce(ar_areakey::VARCHAR, '') AS row_key, 'ar_name' AS column_name, 'too_long' AS rule, length(ar_name)::INTEGER AS value_length FROM area WHERE length(ar_name) > 25
UNION ALL
SELECT 'area' AS table_name, coalesce(ar_areakey::VARCHAR, '') AS row_key, 'ar_comment' AS column_name, 'too_long' AS rule, length(ar_comment)::INTEGER AS value_length FROM area WHERE length(ar_comment) > 152
UNION ALL
SELECT 'country' AS table_name, coalesce(co_countrykey::VARCHAR, '') AS row_key, 'co_countrykey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM country WHERE co_countrykey IS NULL
UNION ALL
SELECT 'country' AS table_name, coalesce(co_countrykey::VARCHAR, '') AS row_key, 'co_name' AS column_name, 'too_long' AS rule, length(co_name)::INTEGER AS value_length FROM country WHERE length(co_name) > 25
UNION ALL
SELECT 'country' AS table_name, coalesce(co_countrykey::VARCHAR, '') AS row_key, 'co_comment' AS column_name, 'too_long' AS rule, length(co_comment)::INTEGER AS value_length FROM country WHERE length(co_comment) > 152
UNION ALL
SELECT 'account' AS table_name, coalesce(ac_accountkey::VARCHAR, '') AS row_key, 'ac_accountkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM account WHERE ac_accountkey IS NULL
UNION ALL
SELECT 'account' AS table_name, coalesce(ac_accountkey::VARCHAR, '') AS row_key, 'ac_name' AS column_name, 'too_long' AS rule, length(ac_name)::INTEGER AS value_length FROM account WHERE length(ac_name) > 25
UNION ALL
SELECT 'account' AS table_name, coalesce(ac_accountkey::VARCHAR, '') AS row_key, 'ac_address' AS column_name, 'too_long' AS rule, length(ac_address)::INTEGER AS value_length FROM account WHERE length(ac_address) > 40
UNION ALL
SELECT 'account' AS table_name, coalesce(ac_accountkey::VARCHAR, '') AS row_key, 'ac_phone' AS column_name, 'too_long' AS rule, length(ac_phone)::INTEGER AS value_length FROM account WHERE length(ac_phone) > 15
UNION ALL
SELECT 'account' AS table_name, coalesce(ac_accountkey::VARCHAR, '') AS row_key, 'ac_mktsegment' AS column_name, 'too_long' AS rule, length(ac_mktsegment)::INTEGER AS value_length FROM account WHERE length(ac_mktsegment) > 10
UNION ALL
SELECT 'account' AS table_name, coalesce(ac_accountkey::VARCHAR, '') AS row_key, 'ac_comment' AS column_name, 'too_long' AS rule, length(ac_comment)::INTEGER AS value_length FROM account WHERE length(ac_comment) > 117
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_providerkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_providerkey IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_name' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_name IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_address' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_address IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_countrykey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_countrykey IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_phone' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_phone IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_acctbal' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_acctbal IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_comment' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM provider WHERE pr_comment IS NULL
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_name' AS column_name, 'too_long' AS rule, length(pr_name)::INTEGER AS value_length FROM provider WHERE length(pr_name) > 25
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_address' AS column_name, 'too_long' AS rule, length(pr_address)::INTEGER AS value_length FROM provider WHERE length(pr_address) > 40
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_phone' AS column_name, 'too_long' AS rule, length(pr_phone)::INTEGER AS value_length FROM provider WHERE length(pr_phone) > 15
UNION ALL
SELECT 'provider' AS table_name, coalesce(pr_providerkey::VARCHAR, '') AS row_key, 'pr_comment' AS column_name, 'too_long' AS rule, length(pr_comment)::INTEGER AS value_length FROM provider WHERE length(pr_comment) > 101
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_productkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_productkey IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_name' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_name IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_mfgr' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_mfgr IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_brand' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_brand IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_type' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_type IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_size' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_size IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_container' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_container IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_retailprice' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_retailprice IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_comment' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM product WHERE pd_comment IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_name' AS column_name, 'too_long' AS rule, length(pd_name)::INTEGER AS value_length FROM product WHERE length(pd_name) > 55
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_mfgr' AS column_name, 'too_long' AS rule, length(pd_mfgr)::INTEGER AS value_length FROM product WHERE length(pd_mfgr) > 25
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_brand' AS column_name, 'too_long' AS rule, length(pd_brand)::INTEGER AS value_length FROM product WHERE length(pd_brand) > 10
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_type' AS column_name, 'too_long' AS rule, length(pd_type)::INTEGER AS value_length FROM product WHERE length(pd_type) > 25
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_container' AS column_name, 'too_long' AS rule, length(pd_container)::INTEGER AS value_length FROM product WHERE length(pd_container) > 10
UNION ALL
SELECT 'product' AS table_name, coalesce(pd_productkey::VARCHAR, '') AS row_key, 'pd_comment' AS column_name, 'too_long' AS rule, length(pd_comment)::INTEGER AS value_length FROM product WHERE length(pd_comment) > 23
UNION ALL
SELECT 'supply_offer' AS table_name, coalesce(so_productkey::VARCHAR, '') || '|' || coalesce(so_providerkey::VARCHAR, '') AS row_key, 'so_productkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM supply_offer WHERE so_productkey IS NULL
UNION ALL
SELECT 'supply_offer' AS table_name, coalesce(so_productkey::VARCHAR, '') || '|' || coalesce(so_providerkey::VARCHAR, '') AS row_key, 'so_providerkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM supply_offer WHERE so_providerkey IS NULL
UNION ALL
SELECT 'supply_offer' AS table_name, coalesce(so_productkey::VARCHAR, '') || '|' || coalesce(so_providerkey::VARCHAR, '') AS row_key, 'so_availqty' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM supply_offer WHERE so_availqty IS NULL
UNION ALL
SELECT 'supply_offer' AS table_name, coalesce(so_productkey::VARCHAR, '') || '|' || coalesce(so_providerkey::VARCHAR, '') AS row_key, 'so_supplycost' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM supply_offer WHERE so_supplycost IS NULL
UNION ALL
SELECT 'supply_offer' AS table_name, coalesce(so_productkey::VARCHAR, '') || '|' || coalesce(so_providerkey::VARCHAR, '') AS row_key, 'so_comment' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM supply_offer WHERE so_comment IS NULL
UNION ALL
SELECT 'supply_offer' AS table_name, coalesce(so_productkey::VARCHAR, '') || '|' || coalesce(so_providerkey::VARCHAR, '') AS row_key, 'so_comment' AS column_name, 'too_long' AS rule, length(so_comment)::INTEGER AS value_length FROM supply_offer WHERE length(so_comment) > 199
UNION ALL
SELECT 'purchase_order' AS table_name, coalesce(po_orderkey::VARCHAR, '') AS row_key, 'po_orderkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM purchase_order WHERE po_orderkey IS NULL
UNION ALL
SELECT 'purchase_order' AS table_name, coalesce(po_orderkey::VARCHAR, '') AS row_key, 'po_orderstatus' AS column_name, 'too_long' AS rule, length(po_orderstatus)::INTEGER AS value_length FROM purchase_order WHERE length(po_orderstatus) > 1
UNION ALL
SELECT 'purchase_order' AS table_name, coalesce(po_orderkey::VARCHAR, '') AS row_key, 'po_orderpriority' AS column_name, 'too_long' AS rule, length(po_orderpriority)::INTEGER AS value_length FROM purchase_order WHERE length(po_orderpriority) > 15
UNION ALL
SELECT 'purchase_order' AS table_name, coalesce(po_orderkey::VARCHAR, '') AS row_key, 'po_comment' AS column_name, 'too_long' AS rule, length(po_comment)::INTEGER AS value_length FROM purchase_order WHERE length(po_comment) > 79
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_orderkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM order_line WHERE ol_orderkey IS NULL
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_linenumber' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM order_line WHERE ol_linenumber IS NULL
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_providerkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM order_line WHERE ol_providerkey IS NULL
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_returnflag' AS column_name, 'too_long' AS rule, length(ol_returnflag)::INTEGER AS value_length FROM order_line WHERE length(ol_returnflag) > 1
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_linestatus' AS column_name, 'too_long' AS rule, length(ol_linestatus)::INTEGER AS value_length FROM order_line WHERE length(ol_linestatus) > 1
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_shipinstruct' AS column_name, 'too_long' AS rule, length(ol_shipinstruct)::INTEGER AS value_length FROM order_line WHERE length(ol_shipinstruct) > 25
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_shipmode' AS column_name, 'too_long' AS rule, length(ol_shipmode)::INTEGER AS value_length FROM order_line WHERE length(ol_shipmode) > 10
UNION ALL
SELECT 'order_line' AS table_name, coalesce(ol_orderkey::VARCHAR, '') || '|' || coalesce(ol_linenumber::VARCHAR, '') AS row_key, 'ol_comment' AS column_name, 'too_long' AS rule, length(ol_comment)::INTEGER AS value_length FROM order_line WHERE length(ol_comment) > 44
UNION ALL
SELECT 'staff' AS table_name, coalesce(st_staffkey::VARCHAR, '') AS row_key, 'st_staffkey' AS column_name, 'null' AS rule, NULL::INTEGER AS value_length FROM staff WHERE st_staffkey IS NULL
UNION ALL
SELECT 'staff' AS table_name, coalesce(st_staffkey::VARCHAR, '') AS row_key, 'st_name' AS column_name, 'too_long' AS rule, length(st_name)::INTEGER AS value_length FROM staff WHERE length(st_name) > 25
UNION ALL
SELECT 'staff' AS table_name, coalesce(st_staffkey::VARCHAR, '') AS row_key, 'st_title' AS column_name, 'too_long' AS rule, length(st_title)::INTEGER AS value_length FROM staff WHERE length(st_title) > 25
