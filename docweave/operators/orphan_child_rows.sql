-- Each stored child row whose non-NULL foreign key matches no parent row.
SELECT
    ch.c AS constraint_name,
    ch.ck AS child_key,
    CASE WHEN ch.n = 1 THEN ch.k1::VARCHAR ELSE ch.k1::VARCHAR || '|' || ch.k2::VARCHAR END AS parent_key
FROM child ch
WHERE ch.k1 IS NOT NULL AND ch.k2 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parent_keys pk WHERE pk.c = ch.c AND pk.k1 = ch.k1 AND pk.k2 = ch.k2)
