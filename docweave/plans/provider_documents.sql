-- Provider documents: every stored provider row with the composite keys of the offers it makes.
WITH offers AS (
    SELECT
        so_providerkey AS k,
        list({'so_productkey': so_productkey, 'so_providerkey': so_providerkey} ORDER BY so_productkey) AS arr
    FROM supply_offer
    WHERE so_providerkey IS NOT NULL
    GROUP BY so_providerkey
)
SELECT
    p.pr_providerkey,
    coalesce(o.arr, []) AS supply_offer,
    to_json({
        'PR_PROVIDERKEY': p.pr_providerkey, 'PR_NAME': p.pr_name, 'PR_ADDRESS': p.pr_address,
        'PR_COUNTRYKEY': p.pr_countrykey, 'PR_PHONE': p.pr_phone, 'PR_ACCTBAL': p.pr_acctbal,
        'PR_COMMENT': p.pr_comment, 'PR_CONTACTSTAFFKEY': p.pr_contactstaffkey,
        'SUPPLY_OFFER': list_transform(coalesce(o.arr, []), lambda x: {'SO_PRODUCTKEY': x.so_productkey, 'SO_PROVIDERKEY': x.so_providerkey})
    })::VARCHAR AS json_data
FROM provider p
LEFT JOIN offers o ON p.pr_providerkey = o.k
