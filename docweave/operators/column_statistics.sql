-- Per (table, column) of the keyed tables: NULLs, longest string, rows over the declared length, distinct values.
SELECT 'area' AS table_name, 'ar_areakey' AS column_name, count(*) FILTER (WHERE ar_areakey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ar_areakey)::BIGINT AS distinct_values FROM area
UNION ALL
SELECT 'area' AS table_name, 'ar_name' AS column_name, count(*) FILTER (WHERE ar_name IS NULL)::BIGINT AS null_rows, max(length(ar_name))::INTEGER AS max_length, count(*) FILTER (WHERE length(ar_name) > 25)::BIGINT AS over_limit, count(DISTINCT ar_name)::BIGINT AS distinct_values FROM area
UNION ALL
SELECT 'area' AS table_name, 'ar_comment' AS column_name, count(*) FILTER (WHERE ar_comment IS NULL)::BIGINT AS null_rows, max(length(ar_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(ar_comment) > 152)::BIGINT AS over_limit, count(DISTINCT ar_comment)::BIGINT AS distinct_values FROM area
UNION ALL
SELECT 'country' AS table_name, 'co_countrykey' AS column_name, count(*) FILTER (WHERE co_countrykey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT co_countrykey)::BIGINT AS distinct_values FROM country
UNION ALL
SELECT 'country' AS table_name, 'co_name' AS column_name, count(*) FILTER (WHERE co_name IS NULL)::BIGINT AS null_rows, max(length(co_name))::INTEGER AS max_length, count(*) FILTER (WHERE length(co_name) > 25)::BIGINT AS over_limit, count(DISTINCT co_name)::BIGINT AS distinct_values FROM country
UNION ALL
SELECT 'country' AS table_name, 'co_areakey' AS column_name, count(*) FILTER (WHERE co_areakey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT co_areakey)::BIGINT AS distinct_values FROM country
UNION ALL
SELECT 'country' AS table_name, 'co_comment' AS column_name, count(*) FILTER (WHERE co_comment IS NULL)::BIGINT AS null_rows, max(length(co_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(co_comment) > 152)::BIGINT AS over_limit, count(DISTINCT co_comment)::BIGINT AS distinct_values FROM country
UNION ALL
SELECT 'account' AS table_name, 'ac_accountkey' AS column_name, count(*) FILTER (WHERE ac_accountkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ac_accountkey)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_name' AS column_name, count(*) FILTER (WHERE ac_name IS NULL)::BIGINT AS null_rows, max(length(ac_name))::INTEGER AS max_length, count(*) FILTER (WHERE length(ac_name) > 25)::BIGINT AS over_limit, count(DISTINCT ac_name)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_address' AS column_name, count(*) FILTER (WHERE ac_address IS NULL)::BIGINT AS null_rows, max(length(ac_address))::INTEGER AS max_length, count(*) FILTER (WHERE length(ac_address) > 40)::BIGINT AS over_limit, count(DISTINCT ac_address)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_countrykey' AS column_name, count(*) FILTER (WHERE ac_countrykey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ac_countrykey)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_phone' AS column_name, count(*) FILTER (WHERE ac_phone IS NULL)::BIGINT AS null_rows, max(length(ac_phone))::INTEGER AS max_length, count(*) FILTER (WHERE length(ac_phone) > 15)::BIGINT AS over_limit, count(DISTINCT ac_phone)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_acctbal' AS column_name, count(*) FILTER (WHERE ac_acctbal IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ac_acctbal)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_mktsegment' AS column_name, count(*) FILTER (WHERE ac_mktsegment IS NULL)::BIGINT AS null_rows, max(length(ac_mktsegment))::INTEGER AS max_length, count(*) FILTER (WHERE length(ac_mktsegment) > 10)::BIGINT AS over_limit, count(DISTINCT ac_mktsegment)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'account' AS table_name, 'ac_comment' AS column_name, count(*) FILTER (WHERE ac_comment IS NULL)::BIGINT AS null_rows, max(length(ac_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(ac_comment) > 117)::BIGINT AS over_limit, count(DISTINCT ac_comment)::BIGINT AS distinct_values FROM account
UNION ALL
SELECT 'provider' AS table_name, 'pr_providerkey' AS column_name, count(*) FILTER (WHERE pr_providerkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pr_providerkey)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_name' AS column_name, count(*) FILTER (WHERE pr_name IS NULL)::BIGINT AS null_rows, max(length(pr_name))::INTEGER AS max_length, count(*) FILTER (WHERE length(pr_name) > 25)::BIGINT AS over_limit, count(DISTINCT pr_name)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_address' AS column_name, count(*) FILTER (WHERE pr_address IS NULL)::BIGINT AS null_rows, max(length(pr_address))::INTEGER AS max_length, count(*) FILTER (WHERE length(pr_address) > 40)::BIGINT AS over_limit, count(DISTINCT pr_address)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_countrykey' AS column_name, count(*) FILTER (WHERE pr_countrykey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pr_countrykey)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_phone' AS column_name, count(*) FILTER (WHERE pr_phone IS NULL)::BIGINT AS null_rows, max(length(pr_phone))::INTEGER AS max_length, count(*) FILTER (WHERE length(pr_phone) > 15)::BIGINT AS over_limit, count(DISTINCT pr_phone)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_acctbal' AS column_name, count(*) FILTER (WHERE pr_acctbal IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pr_acctbal)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_comment' AS column_name, count(*) FILTER (WHERE pr_comment IS NULL)::BIGINT AS null_rows, max(length(pr_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(pr_comment) > 101)::BIGINT AS over_limit, count(DISTINCT pr_comment)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'pr_contactstaffkey' AS column_name, count(*) FILTER (WHERE pr_contactstaffkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pr_contactstaffkey)::BIGINT AS distinct_values FROM provider
UNION ALL
SELECT 'product' AS table_name, 'pd_productkey' AS column_name, count(*) FILTER (WHERE pd_productkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pd_productkey)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_name' AS column_name, count(*) FILTER (WHERE pd_name IS NULL)::BIGINT AS null_rows, max(length(pd_name))::INTEGER AS max_length, count(*) FILTER (WHERE length(pd_name) > 55)::BIGINT AS over_limit, count(DISTINCT pd_name)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_mfgr' AS column_name, count(*) FILTER (WHERE pd_mfgr IS NULL)::BIGINT AS null_rows, max(length(pd_mfgr))::INTEGER AS max_length, count(*) FILTER (WHERE length(pd_mfgr) > 25)::BIGINT AS over_limit, count(DISTINCT pd_mfgr)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_brand' AS column_name, count(*) FILTER (WHERE pd_brand IS NULL)::BIGINT AS null_rows, max(length(pd_brand))::INTEGER AS max_length, count(*) FILTER (WHERE length(pd_brand) > 10)::BIGINT AS over_limit, count(DISTINCT pd_brand)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_type' AS column_name, count(*) FILTER (WHERE pd_type IS NULL)::BIGINT AS null_rows, max(length(pd_type))::INTEGER AS max_length, count(*) FILTER (WHERE length(pd_type) > 25)::BIGINT AS over_limit, count(DISTINCT pd_type)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_size' AS column_name, count(*) FILTER (WHERE pd_size IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pd_size)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_container' AS column_name, count(*) FILTER (WHERE pd_container IS NULL)::BIGINT AS null_rows, max(length(pd_container))::INTEGER AS max_length, count(*) FILTER (WHERE length(pd_container) > 10)::BIGINT AS over_limit, count(DISTINCT pd_container)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_retailprice' AS column_name, count(*) FILTER (WHERE pd_retailprice IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT pd_retailprice)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'product' AS table_name, 'pd_comment' AS column_name, count(*) FILTER (WHERE pd_comment IS NULL)::BIGINT AS null_rows, max(length(pd_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(pd_comment) > 23)::BIGINT AS over_limit, count(DISTINCT pd_comment)::BIGINT AS distinct_values FROM product
UNION ALL
SELECT 'supply_offer' AS table_name, 'so_productkey' AS column_name, count(*) FILTER (WHERE so_productkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT so_productkey)::BIGINT AS distinct_values FROM supply_offer
UNION ALL
SELECT 'supply_offer' AS table_name, 'so_providerkey' AS column_name, count(*) FILTER (WHERE so_providerkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT so_providerkey)::BIGINT AS distinct_values FROM supply_offer
UNION ALL
SELECT 'supply_offer' AS table_name, 'so_availqty' AS column_name, count(*) FILTER (WHERE so_availqty IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT so_availqty)::BIGINT AS distinct_values FROM supply_offer
UNION ALL
SELECT 'supply_offer' AS table_name, 'so_supplycost' AS column_name, count(*) FILTER (WHERE so_supplycost IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT so_supplycost)::BIGINT AS distinct_values FROM supply_offer
UNION ALL
SELECT 'supply_offer' AS table_name, 'so_comment' AS column_name, count(*) FILTER (WHERE so_comment IS NULL)::BIGINT AS null_rows, max(length(so_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(so_comment) > 199)::BIGINT AS over_limit, count(DISTINCT so_comment)::BIGINT AS distinct_values FROM supply_offer
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_orderkey' AS column_name, count(*) FILTER (WHERE po_orderkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT po_orderkey)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_accountkey' AS column_name, count(*) FILTER (WHERE po_accountkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT po_accountkey)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_orderstatus' AS column_name, count(*) FILTER (WHERE po_orderstatus IS NULL)::BIGINT AS null_rows, max(length(po_orderstatus))::INTEGER AS max_length, count(*) FILTER (WHERE length(po_orderstatus) > 1)::BIGINT AS over_limit, count(DISTINCT po_orderstatus)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_totalprice' AS column_name, count(*) FILTER (WHERE po_totalprice IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT po_totalprice)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_orderdate' AS column_name, count(*) FILTER (WHERE po_orderdate IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT po_orderdate)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_orderpriority' AS column_name, count(*) FILTER (WHERE po_orderpriority IS NULL)::BIGINT AS null_rows, max(length(po_orderpriority))::INTEGER AS max_length, count(*) FILTER (WHERE length(po_orderpriority) > 15)::BIGINT AS over_limit, count(DISTINCT po_orderpriority)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_clerkkey' AS column_name, count(*) FILTER (WHERE po_clerkkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT po_clerkkey)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_shippriority' AS column_name, count(*) FILTER (WHERE po_shippriority IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT po_shippriority)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'purchase_order' AS table_name, 'po_comment' AS column_name, count(*) FILTER (WHERE po_comment IS NULL)::BIGINT AS null_rows, max(length(po_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(po_comment) > 79)::BIGINT AS over_limit, count(DISTINCT po_comment)::BIGINT AS distinct_values FROM purchase_order
UNION ALL
SELECT 'order_line' AS table_name, 'ol_orderkey' AS column_name, count(*) FILTER (WHERE ol_orderkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_orderkey)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_productkey' AS column_name, count(*) FILTER (WHERE ol_productkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_productkey)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_providerkey' AS column_name, count(*) FILTER (WHERE ol_providerkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_providerkey)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_linenumber' AS column_name, count(*) FILTER (WHERE ol_linenumber IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_linenumber)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_quantity' AS column_name, count(*) FILTER (WHERE ol_quantity IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_quantity)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_extendedprice' AS column_name, count(*) FILTER (WHERE ol_extendedprice IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_extendedprice)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_discount' AS column_name, count(*) FILTER (WHERE ol_discount IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_discount)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_tax' AS column_name, count(*) FILTER (WHERE ol_tax IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_tax)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_returnflag' AS column_name, count(*) FILTER (WHERE ol_returnflag IS NULL)::BIGINT AS null_rows, max(length(ol_returnflag))::INTEGER AS max_length, count(*) FILTER (WHERE length(ol_returnflag) > 1)::BIGINT AS over_limit, count(DISTINCT ol_returnflag)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_linestatus' AS column_name, count(*) FILTER (WHERE ol_linestatus IS NULL)::BIGINT AS null_rows, max(length(ol_linestatus))::INTEGER AS max_length, count(*) FILTER (WHERE length(ol_linestatus) > 1)::BIGINT AS over_limit, count(DISTINCT ol_linestatus)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_shipdate' AS column_name, count(*) FILTER (WHERE ol_shipdate IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_shipdate)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_commitdate' AS column_name, count(*) FILTER (WHERE ol_commitdate IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_commitdate)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_receiptdate' AS column_name, count(*) FILTER (WHERE ol_receiptdate IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT ol_receiptdate)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_shipinstruct' AS column_name, count(*) FILTER (WHERE ol_shipinstruct IS NULL)::BIGINT AS null_rows, max(length(ol_shipinstruct))::INTEGER AS max_length, count(*) FILTER (WHERE length(ol_shipinstruct) > 25)::BIGINT AS over_limit, count(DISTINCT ol_shipinstruct)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_shipmode' AS column_name, count(*) FILTER (WHERE ol_shipmode IS NULL)::BIGINT AS null_rows, max(length(ol_shipmode))::INTEGER AS max_length, count(*) FILTER (WHERE length(ol_shipmode) > 10)::BIGINT AS over_limit, count(DISTINCT ol_shipmode)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'order_line' AS table_name, 'ol_comment' AS column_name, count(*) FILTER (WHERE ol_comment IS NULL)::BIGINT AS null_rows, max(length(ol_comment))::INTEGER AS max_length, count(*) FILTER (WHERE length(ol_comment) > 44)::BIGINT AS over_limit, count(DISTINCT ol_comment)::BIGINT AS distinct_values FROM order_line
UNION ALL
SELECT 'staff' AS table_name, 'st_staffkey' AS column_name, count(*) FILTER (WHERE st_staffkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT st_staffkey)::BIGINT AS distinct_values FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'st_name' AS column_name, count(*) FILTER (WHERE st_name IS NULL)::BIGINT AS null_rows, max(length(st_name))::INTEGER AS max_length, count(*) FILTER (WHERE length(st_name) > 25)::BIGINT AS over_limit, count(DISTINCT st_name)::BIGINT AS distinct_values FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'st_title' AS column_name, count(*) FILTER (WHERE st_title IS NULL)::BIGINT AS null_rows, max(length(st_title))::INTEGER AS max_length, count(*) FILTER (WHERE length(st_title) > 25)::BIGINT AS over_limit, count(DISTINCT st_title)::BIGINT AS distinct_values FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'st_managerkey' AS column_name, count(*) FILTER (WHERE st_managerkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT st_managerkey)::BIGINT AS distinct_values FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'st_providerkey' AS column_name, count(*) FILTER (WHERE st_providerkey IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT st_providerkey)::BIGINT AS distinct_values FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'st_hiredate' AS column_name, count(*) FILTER (WHERE st_hiredate IS NULL)::BIGINT AS null_rows, NULL::INTEGER AS max_length, NULL::BIGINT AS over_limit, count(DISTINCT st_hiredate)::BIGINT AS distinct_values FROM staff
