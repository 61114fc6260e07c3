-- Problems of the key catalog against the tables' schemas: unknown names, parents without keys, mismatched or gapped keys.
WITH kc AS (
    SELECT DISTINCT ON (kc_constraint_name, kc_key_sequence)
        kc_constraint_name AS c, upper(trim(kc_constraint_type)) AS ty, lower(trim(kc_table_name)) AS t,
        lower(trim(kc_column_name)) AS col, kc_key_sequence AS seq,
        lower(trim(kc_ref_table_name)) AS rt, lower(trim(kc_ref_column_name)) AS rcol
    FROM key_constraint
),
cols AS (
    SELECT lower(table_name) AS t, lower(column_name) AS col FROM information_schema.columns
),
problems AS (
    SELECT c, 'unknown_table' AS problem FROM kc
    WHERE t NOT IN (SELECT t FROM cols) OR (rt IS NOT NULL AND rt NOT IN (SELECT t FROM cols))
    UNION
    SELECT c, 'unknown_column' FROM kc
    WHERE (t IN (SELECT t FROM cols) AND NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = kc.t AND cols.col = kc.col))
       OR (rt IN (SELECT t FROM cols) AND NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = kc.rt AND cols.col = kc.rcol))
    UNION
    SELECT f.c, 'no_parent_key' FROM (SELECT DISTINCT c, rt FROM kc WHERE ty = 'FOREIGN KEY') f
    WHERE f.rt NOT IN (SELECT t FROM kc WHERE ty = 'PRIMARY KEY')
    UNION
    SELECT f.c, 'key_mismatch'
    FROM (SELECT c, any_value(rt) AS rt, list(rcol ORDER BY seq) AS cols FROM kc WHERE ty = 'FOREIGN KEY' GROUP BY c) f
    JOIN (SELECT t, list(col ORDER BY seq) AS cols FROM kc WHERE ty = 'PRIMARY KEY' GROUP BY t) p ON p.t = f.rt
    WHERE f.cols <> p.cols
    UNION
    SELECT c, 'bad_sequence' FROM kc GROUP BY c HAVING min(seq) <> 1 OR max(seq) <> count(*)
)
SELECT c AS constraint_name, problem FROM problems
