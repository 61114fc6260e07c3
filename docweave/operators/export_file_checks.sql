-- Per exported file: lines, blank lines, malformed lines, documents, and whether an import skips it.
WITH judged AS (
    SELECT *,
        el_lineno > 0 AS counted,
        el_line IS NULL OR regexp_full_match(el_line, '\s*') AS blank,
        CASE WHEN el_line IS NOT NULL AND json_valid(el_line) THEN json_type(el_line::JSON) = 'OBJECT' ELSE false END AS object
    FROM export_line
)
SELECT
    min(el_collection) AS collection,
    el_file,
    (NOT suffix(el_file, '.json')) OR bool_or(el_lineno = 0 AND el_line IS NULL) AS skipped,
    count(*) FILTER (WHERE counted)::BIGINT AS lines,
    count(*) FILTER (WHERE counted AND blank)::BIGINT AS blank_lines,
    count(*) FILTER (WHERE counted AND NOT blank AND NOT object)::BIGINT AS malformed,
    count(*) FILTER (WHERE counted AND NOT blank AND object)::BIGINT AS documents
FROM judged
GROUP BY el_file
