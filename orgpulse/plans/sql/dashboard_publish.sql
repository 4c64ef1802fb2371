-- uses: daily_measures, account_per_org, reference_tier_assignment, fct_customer_ai_adoption_30d
WITH known(org_id) AS (
    SELECT id FROM product_orgs
    UNION SELECT org_id FROM account_per_org
    UNION SELECT org_id FROM daily_measures
),
activity AS (
    SELECT
        org_id,
        max(activity_date) AS last_active_date,
        count(*) FILTER (activity_date >= DATE '2025-06-30' - 30) AS active_days,
        sum(total_event_count) FILTER (activity_date >= DATE '2025-06-30' - 30) AS event_count
    FROM daily_measures
    WHERE activity_date <= DATE '2025-06-30'
    GROUP BY org_id
)
SELECT
    org_id, o.name AS org_name, account_segment, current_arr AS arr, health_score, retention_risk,
    reference_tier, effective_adoption_score, adoption_tier, last_active_date,
    coalesce(active_days, 0) AS active_days,
    CAST(coalesce(event_count, 0) AS BIGINT) AS event_count
FROM known
LEFT JOIN account_per_org USING (org_id)
LEFT JOIN reference_tier_assignment USING (org_id)
LEFT JOIN fct_customer_ai_adoption_30d USING (org_id)
LEFT JOIN activity USING (org_id)
LEFT JOIN product_orgs o ON o.id = known.org_id
