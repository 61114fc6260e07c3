-- (parent, child) pairs whose relationship field would collide: a parent column named like the child, or a second foreign key.
WITH fk AS (
    SELECT DISTINCT kc_constraint_name AS c, lower(trim(kc_table_name)) AS t, lower(trim(kc_ref_table_name)) AS r
    FROM key_constraint
    WHERE upper(trim(kc_constraint_type)) = 'FOREIGN KEY'
),
cols AS (
    SELECT lower(table_name) AS t, lower(column_name) AS col FROM information_schema.columns
)
SELECT DISTINCT r AS parent_table, t AS child_table, 'column' AS reason
FROM fk WHERE EXISTS (SELECT 1 FROM cols WHERE cols.t = fk.r AND cols.col = fk.t)
UNION
SELECT r, t, 'second_edge' FROM fk GROUP BY r, t HAVING count(DISTINCT c) > 1
