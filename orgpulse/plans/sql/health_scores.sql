-- Health scores in every window that a job uses. The scorecard's window is the one without an
-- end; the others end on a Monday or on the date of the CRM snapshot.
-- uses: daily_measures
WITH windows AS (
    SELECT DATE '2025-06-30' - 90 AS first_date, CAST(NULL AS DATE) AS last_date
    UNION ALL
    SELECT DATE '2025-05-31' - 90, DATE '2025-05-31'
    UNION ALL
    SELECT CAST(monday AS DATE) - 90, CAST(monday AS DATE)
    FROM generate_series(DATE '2025-05-05', DATE '2025-06-30', INTERVAL 7 DAY) AS t(monday)
),
usage AS (
    SELECT
        org_id,
        last_date,
        count(*) AS active_days,
        sum(unique_user_count) AS user_days,
        max(unique_user_count) AS engagement_level,
        sum(ai_events) / sum(total_event_count) AS ai_share,
        (SELECT count(*) FROM product_users WHERE organization_id = org_id) AS seats
    FROM daily_measures
    JOIN windows ON activity_date BETWEEN first_date AND coalesce(last_date, DATE 'infinity')
    GROUP BY org_id, last_date
)
SELECT
    *,
    CASE
        WHEN active_days >= 28 THEN 33.3
        WHEN active_days >= 22 THEN 29.8
        WHEN active_days >= 16 THEN 24.5
        ELSE 17.5
    END AS usage_points,
    CASE
        WHEN seats > 0 AND 4 * user_days > 3 * seats * active_days THEN 33.3
        WHEN seats > 0 AND 2 * user_days > seats * active_days THEN 28.0
        ELSE 22.8
    END AS engagement_points,
    CAST(usage_points + engagement_points + 27 AS DECIMAL(18, 1)) AS health_score,
    CASE WHEN health_score >= 90 THEN 'Low' WHEN health_score >= 70 THEN 'Medium' ELSE 'High' END
        AS retention_risk
FROM usage
