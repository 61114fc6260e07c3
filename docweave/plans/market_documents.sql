-- Market documents: one per non-NULL (country, segment) pair of accounts, with the ascending account keys.
SELECT
    ac_countrykey AS m_countrykey,
    ac_mktsegment AS m_segment,
    list(ac_accountkey ORDER BY ac_accountkey) AS account,
    to_json({
        'M_COUNTRYKEY': ac_countrykey, 'M_SEGMENT': ac_mktsegment,
        'ACCOUNT': list(ac_accountkey ORDER BY ac_accountkey)
    })::VARCHAR AS json_data
FROM account
WHERE ac_countrykey IS NOT NULL AND ac_mktsegment IS NOT NULL
GROUP BY ac_countrykey, ac_mktsegment
