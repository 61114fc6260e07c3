-- Primary-key values held by two or more stored rows, with the number of distinct full rows among them.
WITH keyed AS (
    SELECT 'account' AS t, ac_accountkey::VARCHAR AS k, md5(to_json(a)::VARCHAR) AS r FROM account a WHERE ac_accountkey IS NOT NULL
    UNION ALL SELECT 'area', ar_areakey::VARCHAR, md5(to_json(a)::VARCHAR) FROM area a WHERE ar_areakey IS NOT NULL
    UNION ALL SELECT 'country', co_countrykey::VARCHAR, md5(to_json(c)::VARCHAR) FROM country c WHERE co_countrykey IS NOT NULL
    UNION ALL SELECT 'order_line', ol_orderkey::VARCHAR || '|' || ol_linenumber::VARCHAR, md5(to_json(o)::VARCHAR)
        FROM order_line o WHERE ol_orderkey IS NOT NULL AND ol_linenumber IS NOT NULL
    UNION ALL SELECT 'product', pd_productkey::VARCHAR, md5(to_json(p)::VARCHAR) FROM product p WHERE pd_productkey IS NOT NULL
    UNION ALL SELECT 'provider', pr_providerkey::VARCHAR, md5(to_json(p)::VARCHAR) FROM provider p WHERE pr_providerkey IS NOT NULL
    UNION ALL SELECT 'purchase_order', po_orderkey::VARCHAR, md5(to_json(p)::VARCHAR) FROM purchase_order p WHERE po_orderkey IS NOT NULL
    UNION ALL SELECT 'staff', st_staffkey::VARCHAR, md5(to_json(s)::VARCHAR) FROM staff s WHERE st_staffkey IS NOT NULL
    UNION ALL SELECT 'supply_offer', so_productkey::VARCHAR || '|' || so_providerkey::VARCHAR, md5(to_json(s)::VARCHAR)
        FROM supply_offer s WHERE so_productkey IS NOT NULL AND so_providerkey IS NOT NULL
)
SELECT t AS table_name, k AS key_value, count(*)::BIGINT AS rows, count(DISTINCT r)::BIGINT AS versions
FROM keyed
GROUP BY t, k
HAVING count(*) >= 2
