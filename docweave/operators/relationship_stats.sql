-- Per foreign key: parent rows, childless parents, matched, orphan and NULL-keyed children, largest fan-out.
SELECT
    names.c AS constraint_name,
    (SELECT count(*) FROM parent p WHERE p.c = names.c)::BIGINT AS parent_rows,
    (SELECT count(*) FROM parent p WHERE p.c = names.c AND NOT EXISTS (
        SELECT 1 FROM child_keys ck WHERE ck.c = p.c AND ck.k1 = p.k1 AND ck.k2 = p.k2))::BIGINT AS childless_parents,
    (SELECT coalesce(sum(children), 0) FROM child_keys ck WHERE ck.c = names.c AND EXISTS (
        SELECT 1 FROM parent_keys pk WHERE pk.c = ck.c AND pk.k1 = ck.k1 AND pk.k2 = ck.k2))::BIGINT AS matched_children,
    (SELECT coalesce(sum(children), 0) FROM child_keys ck WHERE ck.c = names.c AND NOT EXISTS (
        SELECT 1 FROM parent_keys pk WHERE pk.c = ck.c AND pk.k1 = ck.k1 AND pk.k2 = ck.k2))::BIGINT AS orphan_children,
    (SELECT count(*) FROM child ch WHERE ch.c = names.c AND (ch.k1 IS NULL OR ch.k2 IS NULL))::BIGINT AS null_children,
    (SELECT coalesce(max(children), 0) FROM child_keys ck WHERE ck.c = names.c AND EXISTS (
        SELECT 1 FROM parent_keys pk WHERE pk.c = ck.c AND pk.k1 = ck.k1 AND pk.k2 = ck.k2))::BIGINT AS max_fanout
FROM (SELECT DISTINCT c FROM parent) AS names
