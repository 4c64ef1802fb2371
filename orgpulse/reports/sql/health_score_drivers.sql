-- uses: health_scores
SELECT
    org_id,
    active_days,
    seats,
    user_days / nullif(seats * active_days, 0) AS mean_seat_utilisation,
    CAST(usage_points AS DECIMAL(18, 1)) AS usage_component,
    CAST(engagement_points AS DECIMAL(18, 1)) AS engagement_component,
    CAST(17 AS DECIMAL(18, 1)) AS support_component,
    CAST(10 AS DECIMAL(18, 1)) AS renewal_component,
    health_score,
    CASE WHEN active_days < 16 THEN 16 WHEN active_days < 22 THEN 22 WHEN active_days < 28 THEN 28
        END - active_days AS days_to_next_band
FROM health_scores
WHERE last_date IS NULL
