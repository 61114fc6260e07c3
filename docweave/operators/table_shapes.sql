-- Each table's document shape from its stored row count (threshold 10,000) and its role in the key graph.
, counts AS (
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
),
keyed AS (
    SELECT DISTINCT lower(trim(kc_table_name)) AS t FROM key_constraint WHERE upper(trim(kc_constraint_type)) = 'PRIMARY KEY'
),
parents AS (SELECT DISTINCT r AS t FROM fk),
small AS (
    SELECT table_name AS t FROM counts WHERE table_name IN (SELECT t FROM parents) AND row_count < 10000
),
holders AS (
    SELECT e.t, string_agg(DISTINCT e.r, ',' ORDER BY e.r) AS embedded_in
    FROM acyclic e
    WHERE e.t IN (SELECT t FROM small) AND e.r IN (SELECT t FROM small)
    GROUP BY e.t
),
shaped AS (
    SELECT
        c.table_name,
        c.row_count,
        CASE
            WHEN c.table_name NOT IN (SELECT t FROM parents) AND c.table_name NOT IN (SELECT t FROM keyed) THEN 'skipped'
            WHEN c.table_name NOT IN (SELECT t FROM parents) THEN 'independent'
            WHEN c.row_count >= 10000 THEN 'reference'
            WHEN h.embedded_in IS NOT NULL THEN 'embedded'
            ELSE 'embed_root'
        END AS strategy,
        h.embedded_in
    FROM counts c LEFT JOIN holders h ON h.t = c.table_name
)
SELECT table_name, row_count, strategy, CASE WHEN strategy = 'embedded' THEN embedded_in END AS embedded_in
FROM shaped
