-- Purchase-order documents: every stored order row with its (order key, line number) objects.
WITH lines AS (
    SELECT
        ol_orderkey AS k,
        list({'ol_orderkey': ol_orderkey, 'ol_linenumber': ol_linenumber} ORDER BY ol_linenumber, ol_orderkey) AS arr
    FROM order_line
    WHERE ol_orderkey IS NOT NULL
    GROUP BY ol_orderkey
)
SELECT
    p.po_orderkey,
    coalesce(l.arr, []) AS order_line,
    to_json({
        'PO_ORDERKEY': p.po_orderkey, 'PO_ACCOUNTKEY': p.po_accountkey, 'PO_ORDERSTATUS': p.po_orderstatus,
        'PO_TOTALPRICE': p.po_totalprice, 'PO_ORDERDATE': p.po_orderdate, 'PO_ORDERPRIORITY': p.po_orderpriority,
        'PO_CLERKKEY': p.po_clerkkey, 'PO_SHIPPRIORITY': p.po_shippriority, 'PO_COMMENT': p.po_comment,
        'ORDER_LINE': list_transform(coalesce(l.arr, []), lambda x: {'OL_ORDERKEY': x.ol_orderkey, 'OL_LINENUMBER': x.ol_linenumber})
    })::VARCHAR AS json_data
FROM purchase_order p
LEFT JOIN lines l ON p.po_orderkey = l.k
