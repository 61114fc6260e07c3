-- Each catalog table's depth along acyclic foreign keys: 0 without one, else 1 + the deepest table referenced.
, names AS (
    SELECT lower(trim(kc_table_name)) AS t FROM key_constraint
    UNION
    SELECT lower(trim(kc_ref_table_name)) FROM key_constraint WHERE kc_ref_table_name IS NOT NULL
),
paths(t, d) AS (
    SELECT t, 0 FROM names
    UNION
    SELECT e.t, p.d + 1 FROM paths p JOIN acyclic e ON e.r = p.t
)
SELECT t AS table_name, max(d)::INTEGER AS level FROM paths GROUP BY t
