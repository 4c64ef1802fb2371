-- uses: daily_measures, account_per_org
SELECT
    org_id,
    o.name AS org_name,
    o.domain AS org_domain,
    o.created_at AS org_created_date,
    m.* EXCLUDE (org_id),
    account_name AS salesforce_account_name,
    industry, account_segment, seat_tier, current_arr, annualrevenue,
    a.is_paying_customer IS TRUE AS is_paying_customer,
    TIMESTAMP '2025-06-30 23:00:00' AS _loaded_at
FROM daily_measures m
LEFT JOIN account_per_org a USING (org_id)
LEFT JOIN product_orgs o ON o.id = m.org_id
