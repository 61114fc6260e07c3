-- Order-line entries of imported purchase orders that match no imported order-line document.
WITH good AS (
    SELECT el_collection, el_line::JSON AS doc
    FROM export_line
    WHERE suffix(el_file, '.json') AND el_line IS NOT NULL AND NOT regexp_full_match(el_line, '\s*')
      AND json_valid(el_line) AND json_type(el_line::JSON) = 'OBJECT'
),
entries AS (
    SELECT (doc->>'$.PO_ORDERKEY')::BIGINT AS po_orderkey, unnest(from_json(doc->'$.ORDER_LINE', '[{"OL_ORDERKEY":"BIGINT","OL_LINENUMBER":"BIGINT"}]')) AS e
    FROM good WHERE el_collection = 'purchase_order'
),
children AS (
    SELECT DISTINCT (doc->>'$.OL_ORDERKEY')::BIGINT AS k1, (doc->>'$.OL_LINENUMBER')::BIGINT AS k2
    FROM good WHERE el_collection = 'order_line'
)
SELECT po_orderkey, e.OL_ORDERKEY AS ol_orderkey, e.OL_LINENUMBER AS ol_linenumber
FROM entries
WHERE NOT EXISTS (SELECT 1 FROM children WHERE k1 = e.OL_ORDERKEY AND k2 = e.OL_LINENUMBER)
