-- Foreign keys on a directed cycle, with the smallest table name of their strongly connected set.
SELECT
    cy.c AS constraint_name,
    cy.t AS table_name,
    cy.r AS ref_table_name,
    cy.t = cy.r AS self_reference,
    (SELECT min(x) FROM (
        SELECT cy.t AS x
        UNION
        SELECT a.dst FROM reach a WHERE a.src = cy.t AND EXISTS (SELECT 1 FROM reach b WHERE b.src = a.dst AND b.dst = cy.t)
    )) AS component
FROM cyclic cy
