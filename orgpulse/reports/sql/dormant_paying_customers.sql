-- uses: fct_reference_readiness_30d
WITH earlier AS (
    SELECT org_id, max(activity_date) AS last_active_date
    FROM daily_measures
    WHERE activity_date < DATE '2025-06-30' - 30
    GROUP BY org_id
),
recent AS (
    FROM daily_measures WHERE activity_date BETWEEN DATE '2025-06-30' - 30 AND DATE '2025-06-30'
)
SELECT
    org_id,
    o.name AS org_name,
    current_arr AS arr,
    last_active_date,
    CAST(DATE '2025-06-30' - last_active_date AS INT) AS days_silent,
    org_id IN (SELECT org_id FROM fct_reference_readiness_30d) AS in_scorecard
FROM account_per_org a
ANTI JOIN recent USING (org_id)
LEFT JOIN earlier USING (org_id)
LEFT JOIN product_orgs o ON o.id = a.org_id
WHERE is_paying_customer
