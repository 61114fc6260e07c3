-- Stored parent rows whose matching child rows number more than 1,000.
SELECT
    p.c AS constraint_name,
    CASE WHEN p.n = 1 THEN p.k1::VARCHAR ELSE p.k1::VARCHAR || '|' || p.k2::VARCHAR END AS parent_key,
    ck.children::BIGINT AS length
FROM parent p
JOIN child_keys ck ON ck.c = p.c AND ck.k1 = p.k1 AND ck.k2 = p.k2
WHERE ck.children > 1000
