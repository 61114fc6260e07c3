-- Product documents: every stored product row with the composite keys of its supply offers.
WITH offers AS (
    SELECT
        so_productkey AS k,
        list({'so_productkey': so_productkey, 'so_providerkey': so_providerkey} ORDER BY so_providerkey) AS arr
    FROM supply_offer
    WHERE so_productkey IS NOT NULL
    GROUP BY so_productkey
)
SELECT
    p.pd_productkey,
    coalesce(o.arr, []) AS supply_offer,
    to_json({
        'PD_PRODUCTKEY': p.pd_productkey, 'PD_NAME': p.pd_name, 'PD_MFGR': p.pd_mfgr, 'PD_BRAND': p.pd_brand,
        'PD_TYPE': p.pd_type, 'PD_SIZE': p.pd_size, 'PD_CONTAINER': p.pd_container,
        'PD_RETAILPRICE': p.pd_retailprice, 'PD_COMMENT': p.pd_comment,
        'SUPPLY_OFFER': list_transform(coalesce(o.arr, []), lambda x: {'SO_PRODUCTKEY': x.so_productkey, 'SO_PROVIDERKEY': x.so_providerkey})
    })::VARCHAR AS json_data
FROM product p
LEFT JOIN offers o ON p.pd_productkey = o.k
