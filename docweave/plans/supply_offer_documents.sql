-- Supply-offer documents: every stored offer row with the order lines buying that product from that provider.
WITH lines AS (
    SELECT
        ol_productkey AS pk, ol_providerkey AS vk,
        list({'ol_orderkey': ol_orderkey, 'ol_linenumber': ol_linenumber} ORDER BY ol_orderkey, ol_linenumber) AS arr
    FROM order_line
    WHERE ol_productkey IS NOT NULL AND ol_providerkey IS NOT NULL
    GROUP BY ol_productkey, ol_providerkey
)
SELECT
    s.so_productkey,
    s.so_providerkey,
    coalesce(l.arr, []) AS order_line,
    to_json({
        'SO_PRODUCTKEY': s.so_productkey, 'SO_PROVIDERKEY': s.so_providerkey, 'SO_AVAILQTY': s.so_availqty,
        'SO_SUPPLYCOST': s.so_supplycost, 'SO_COMMENT': s.so_comment,
        'ORDER_LINE': list_transform(coalesce(l.arr, []), lambda x: {'OL_ORDERKEY': x.ol_orderkey, 'OL_LINENUMBER': x.ol_linenumber})
    })::VARCHAR AS json_data
FROM supply_offer s
LEFT JOIN lines l ON s.so_productkey = l.pk AND s.so_providerkey = l.vk
