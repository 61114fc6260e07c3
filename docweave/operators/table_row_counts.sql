-- Stored rows of every table, repeats and invalid rows included.
SELECT 'area' AS table_name, count(*)::BIGINT AS row_count FROM area
UNION ALL SELECT 'country', count(*) FROM country
UNION ALL SELECT 'account', count(*) FROM account
UNION ALL SELECT 'provider', count(*) FROM provider
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'supply_offer', count(*) FROM supply_offer
UNION ALL SELECT 'purchase_order', count(*) FROM purchase_order
UNION ALL SELECT 'order_line', count(*) FROM order_line
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'process_log', count(*) FROM process_log
UNION ALL SELECT 'export_line', count(*) FROM export_line
UNION ALL SELECT 'key_constraint', count(*) FROM key_constraint
