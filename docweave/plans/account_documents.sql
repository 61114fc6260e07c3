-- Account documents: every stored account row with the ascending order keys it placed.
WITH orders AS (
    SELECT po_accountkey AS k, list(po_orderkey ORDER BY po_orderkey) AS arr
    FROM purchase_order
    WHERE po_accountkey IS NOT NULL
    GROUP BY po_accountkey
)
SELECT
    a.ac_accountkey,
    coalesce(o.arr, []::BIGINT[]) AS purchase_order,
    to_json({
        'AC_ACCOUNTKEY': a.ac_accountkey, 'AC_NAME': a.ac_name, 'AC_ADDRESS': a.ac_address,
        'AC_COUNTRYKEY': a.ac_countrykey, 'AC_PHONE': a.ac_phone, 'AC_ACCTBAL': a.ac_acctbal,
        'AC_MKTSEGMENT': a.ac_mktsegment, 'AC_COMMENT': a.ac_comment,
        'PURCHASE_ORDER': coalesce(o.arr, []::BIGINT[])
    })::VARCHAR AS json_data
FROM account a
LEFT JOIN orders o ON a.ac_accountkey = o.k
