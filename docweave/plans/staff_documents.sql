-- Staff documents: direct reports, providers they are contact for, and orders they clerked.
WITH reports AS (
    SELECT st_managerkey AS k, list(st_staffkey ORDER BY st_staffkey) AS arr
    FROM staff WHERE st_managerkey IS NOT NULL GROUP BY st_managerkey
),
contacts AS (
    SELECT pr_contactstaffkey AS k, list(pr_providerkey ORDER BY pr_providerkey) AS arr
    FROM provider WHERE pr_contactstaffkey IS NOT NULL GROUP BY pr_contactstaffkey
),
clerked AS (
    SELECT po_clerkkey AS k, list(po_orderkey ORDER BY po_orderkey) AS arr
    FROM purchase_order WHERE po_clerkkey IS NOT NULL GROUP BY po_clerkkey
)
SELECT
    s.st_staffkey,
    coalesce(r.arr, []::BIGINT[]) AS staff,
    coalesce(c.arr, []::BIGINT[]) AS provider,
    coalesce(o.arr, []::BIGINT[]) AS purchase_order,
    to_json({
        'ST_STAFFKEY': s.st_staffkey, 'ST_NAME': s.st_name, 'ST_TITLE': s.st_title,
        'ST_MANAGERKEY': s.st_managerkey, 'ST_PROVIDERKEY': s.st_providerkey, 'ST_HIREDATE': s.st_hiredate,
        'STAFF': coalesce(r.arr, []::BIGINT[]), 'PROVIDER': coalesce(c.arr, []::BIGINT[]),
        'PURCHASE_ORDER': coalesce(o.arr, []::BIGINT[])
    })::VARCHAR AS json_data
FROM staff s
LEFT JOIN reports r ON r.k = s.st_staffkey
LEFT JOIN contacts c ON c.k = s.st_staffkey
LEFT JOIN clerked o ON o.k = s.st_staffkey
