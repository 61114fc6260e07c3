-- Flat order-line documents: one per stored row.
SELECT
    ol_orderkey,
    ol_linenumber,
    to_json({
        'OL_ORDERKEY': ol_orderkey, 'OL_PRODUCTKEY': ol_productkey, 'OL_PROVIDERKEY': ol_providerkey,
        'OL_LINENUMBER': ol_linenumber, 'OL_QUANTITY': ol_quantity, 'OL_EXTENDEDPRICE': ol_extendedprice,
        'OL_DISCOUNT': ol_discount, 'OL_TAX': ol_tax, 'OL_RETURNFLAG': ol_returnflag,
        'OL_LINESTATUS': ol_linestatus, 'OL_SHIPDATE': ol_shipdate, 'OL_COMMITDATE': ol_commitdate,
        'OL_RECEIPTDATE': ol_receiptdate, 'OL_SHIPINSTRUCT': ol_shipinstruct, 'OL_SHIPMODE': ol_shipmode,
        'OL_COMMENT': ol_comment
    })::VARCHAR AS json_data
FROM order_line
