-- uses: health_scores, account_per_org
WITH sized AS (
    SELECT *, if(current_arr > 250000, 45, if(current_arr > 150000, 43, 33.75)) AS size_points
    FROM health_scores
    LEFT JOIN account_per_org USING (org_id)
    WHERE last_date IS NULL
)
SELECT
    org_id,
    o.name AS org_name,
    current_arr AS arr,
    engagement_level,
    health_score,
    CAST(round(0.35 * health_score + size_points + 14.25 + 5, 1) AS DECIMAL(18, 1))
        AS reference_readiness_score,
    retention_risk,
    (current_arr > 150000 AND health_score >= 90) IS TRUE AS case_study_ready,
    TIMESTAMP '2025-06-30 23:00:00' AS _loaded_at
FROM sized
LEFT JOIN product_orgs o ON o.id = org_id
