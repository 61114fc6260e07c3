-- Area documents: one per (area, country) pair, the country embedded with its account and provider keys.
WITH accounts AS (
    SELECT ac_countrykey AS k, list(ac_accountkey ORDER BY ac_accountkey) AS arr
    FROM account WHERE ac_countrykey IS NOT NULL GROUP BY ac_countrykey
),
providers AS (
    SELECT pr_countrykey AS k, list(pr_providerkey ORDER BY pr_providerkey) AS arr
    FROM provider WHERE pr_countrykey IS NOT NULL GROUP BY pr_countrykey
)
SELECT
    a.ar_areakey,
    c.co_countrykey,
    coalesce(ac.arr, []::BIGINT[]) AS account,
    coalesce(pr.arr, []::BIGINT[]) AS provider,
    to_json({
        'AR_AREAKEY': a.ar_areakey, 'AR_NAME': a.ar_name, 'AR_COMMENT': a.ar_comment,
        'COUNTRY': {
            'CO_COUNTRYKEY': c.co_countrykey, 'CO_NAME': c.co_name, 'CO_AREAKEY': c.co_areakey,
            'CO_COMMENT': c.co_comment,
            'ACCOUNT': coalesce(ac.arr, []::BIGINT[]), 'PROVIDER': coalesce(pr.arr, []::BIGINT[])
        }
    })::VARCHAR AS json_data
FROM area a
JOIN country c ON c.co_areakey = a.ar_areakey
LEFT JOIN accounts ac ON ac.k = c.co_countrykey
LEFT JOIN providers pr ON pr.k = c.co_countrykey
