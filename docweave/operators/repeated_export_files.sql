-- Exported files whose line sequence equals another file's in the same collection.
WITH content AS (
    SELECT el_collection, el_file,
        string_agg(coalesce('s' || el_line, 'N'), chr(30) ORDER BY el_lineno) AS body
    FROM export_line
    GROUP BY el_collection, el_file
),
groups AS (
    SELECT el_collection, body, min(el_file) AS first_file, count(*) AS copies
    FROM content GROUP BY el_collection, body HAVING count(*) >= 2
)
SELECT c.el_collection AS collection, c.el_file, g.first_file, g.copies::BIGINT AS copies
FROM content c JOIN groups g ON c.el_collection = g.el_collection AND c.body = g.body
