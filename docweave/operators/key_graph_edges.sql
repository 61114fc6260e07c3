-- The foreign-key graph of the key catalog: one edge per foreign key, reachability, and edges off every cycle.
WITH RECURSIVE fk AS (
    SELECT DISTINCT kc_constraint_name AS c, lower(trim(kc_table_name)) AS t, lower(trim(kc_ref_table_name)) AS r
    FROM key_constraint
    WHERE upper(trim(kc_constraint_type)) = 'FOREIGN KEY'
),
reach(src, dst) AS (
    SELECT t, r FROM fk
    UNION
    SELECT reach.src, fk.r FROM reach JOIN fk ON reach.dst = fk.t
),
cyclic AS (
    SELECT fk.* FROM fk
    WHERE fk.t = fk.r OR EXISTS (SELECT 1 FROM reach WHERE reach.src = fk.r AND reach.dst = fk.t)
),
acyclic AS (
    SELECT * FROM fk WHERE c NOT IN (SELECT c FROM cyclic)
)
