-- uses: fct_customer_ai_adoption_30d
WITH active AS (
    SELECT org_id, count(DISTINCT distinct_id) AS active_users
    FROM event_org_mapping
    WHERE activity_date >= DATE '2025-06-30' - 30
    GROUP BY org_id
),
measured AS (
    SELECT
        *,
        (20000 * unique_ai_users + active_users) // (2 * active_users) * 0.01 AS engagement,
        0.4 * ai_tickets_pct + 3 * distinct_ai_features + 0.3 * engagement AS score
    FROM fct_customer_ai_adoption_30d
    JOIN active USING (org_id)
)
SELECT
    org_id, org_name, arr, distinct_ai_features, unique_ai_users, ai_tickets_pct,
    effective_adoption_score, adoption_tier, active_users,
    CAST(engagement AS DECIMAL(18, 2)) AS ai_engagement_pct,
    CAST(round(score, 1) AS DECIMAL(18, 1)) AS measured_adoption_score,
    if(score >= 90, 'Champion', if(score >= 70, 'Adopter', if(score >= 50, 'Growing', 'At-Risk')))
        AS measured_adoption_tier
FROM measured
