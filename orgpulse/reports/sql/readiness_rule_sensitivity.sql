-- uses: fct_reference_readiness_30d
WITH month AS (
    SELECT
        org_id,
        count(DISTINCT activity_date) AS active_days,
        count(DISTINCT (activity_date, distinct_id)) FILTER (event_source = 'user_level')
            AS user_days,
        (SELECT count(*) FROM product_users WHERE organization_id = org_id) AS seats
    FROM event_org_mapping
    WHERE activity_date BETWEEN DATE '2025-06-30' - 30 AND DATE '2025-06-30'
    GROUP BY org_id
),
revised AS (
    SELECT
        r.*,
        CAST(date_diff('month', created_at, DATE '2025-06-30') AS INT) AS tenure_months,
        CASE
            WHEN active_days >= 28 THEN 33.3
            WHEN active_days >= 22 THEN 29.8
            WHEN active_days >= 16 THEN 24.5
            ELSE 17.5
        END + CASE
            WHEN seats > 0 AND 4 * user_days > 3 * seats * active_days THEN 33.3
            WHEN seats > 0 AND 2 * user_days > seats * active_days THEN 28.0
            ELSE 22.8
        END + 27 AS health,
        0.35 * health
            + if(arr > 250000, 45, if(arr > 150000, 43, 33.75))
            + if(tenure_months > 12, 14.25, 10.5)
            + 5 AS readiness
    FROM fct_reference_readiness_30d r
    LEFT JOIN month USING (org_id)
    LEFT JOIN product_orgs ON id = r.org_id
)
SELECT
    org_id,
    health_score,
    reference_readiness_score,
    tenure_months,
    CAST(health AS DECIMAL(18, 1)) AS revised_health_score,
    CAST(round(readiness, 1) AS DECIMAL(18, 1)) AS revised_readiness_score,
    if(health >= 90, 'Low', if(health >= 70, 'Medium', 'High')) AS revised_retention_risk
FROM revised
