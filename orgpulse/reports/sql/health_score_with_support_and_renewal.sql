-- uses: health_score_drivers, account_per_org
WITH ratings AS (
    SELECT trim(organization_id) AS org_id, count(*) AS responses, sum(score) AS stars
    FROM (SELECT DISTINCT * FROM support_surveys)
    WHERE score BETWEEN 1 AND 5
        AND CAST(responded_at AS DATE) BETWEEN DATE '2025-06-30' - 90 AND DATE '2025-06-30'
    GROUP BY org_id
),
renewals AS (
    SELECT org_id, CAST(max(CAST(renews_at AS DATE)) - DATE '2025-06-30' AS INT) AS days_to_renewal
    FROM account_terms
    JOIN account_per_org USING (account_id)
    WHERE is_cancelled IS NOT TRUE
    GROUP BY org_id
),
measured AS (
    SELECT
        *,
        coalesce(responses, 0) + 3 AS weight,
        (20 * (4 * coalesce(stars, 0) + 3 * 17) + weight) // (2 * weight) * 0.1 AS support,
        CASE
            WHEN days_to_renewal < 0 THEN 0.0
            WHEN days_to_renewal <= 30 THEN 5.0
            WHEN days_to_renewal <= 90 THEN 7.5
            ELSE 10.0
        END AS renewal,
        usage_component + engagement_component + support + renewal AS health
    FROM health_score_drivers
    LEFT JOIN ratings USING (org_id)
    LEFT JOIN renewals USING (org_id)
)
SELECT
    org_id,
    coalesce(responses, 0) AS survey_responses,
    stars / responses AS mean_satisfaction,
    days_to_renewal, usage_component, engagement_component,
    CAST(support AS DECIMAL(18, 1)) AS support_component,
    CAST(renewal AS DECIMAL(18, 1)) AS renewal_component,
    CAST(health AS DECIMAL(18, 1)) AS health_score,
    if(health >= 90, 'Low', if(health >= 70, 'Medium', 'High')) AS retention_risk,
    measured.health_score AS scorecard_health_score
FROM measured
