-- Exported purchase-order documents read with declared types: good lines of .json files only.
WITH good AS (
    SELECT el_file, el_lineno, el_line::JSON AS doc
    FROM export_line
    WHERE el_collection = 'purchase_order' AND suffix(el_file, '.json') AND el_line IS NOT NULL
      AND NOT regexp_full_match(el_line, '\s*') AND json_valid(el_line) AND json_type(el_line::JSON) = 'OBJECT'
)
SELECT
    el_file,
    el_lineno,
    (doc->>'$.PO_ORDERKEY')::BIGINT AS po_orderkey,
    doc->>'$.PO_ORDERSTATUS' AS po_orderstatus,
    (doc->>'$.PO_TOTALPRICE')::DECIMAL(15, 2) AS po_totalprice,
    (doc->>'$.PO_ORDERDATE')::DATE AS po_orderdate,
    list_transform(
        from_json(doc->'$.ORDER_LINE', '[{"OL_ORDERKEY":"BIGINT","OL_LINENUMBER":"BIGINT"}]'),
        lambda e: {'ol_orderkey': e.OL_ORDERKEY, 'ol_linenumber': e.OL_LINENUMBER}
    ) AS order_line
FROM good
