-- Per foreign key, the ten existing parent keys with the most child rows; ties go to the smaller key.
SELECT constraint_name, rank, parent_key, children
FROM (
    SELECT
        ck.c AS constraint_name,
        row_number() OVER (PARTITION BY ck.c ORDER BY ck.children DESC, ck.k1, ck.k2)::INTEGER AS rank,
        CASE WHEN ck.n = 1 THEN ck.k1::VARCHAR ELSE ck.k1::VARCHAR || '|' || ck.k2::VARCHAR END AS parent_key,
        ck.children::BIGINT AS children
    FROM child_keys ck
    WHERE EXISTS (SELECT 1 FROM parent_keys pk WHERE pk.c = ck.c AND pk.k1 = ck.k1 AND pk.k2 = ck.k2)
)
WHERE rank <= 10
