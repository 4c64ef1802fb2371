-- uses: user_events, account_per_org
WITH user_weeks AS (
    SELECT
        account_segment,
        list(DISTINCT CAST(date_trunc('week', activity_date) AS DATE)) AS active_in,
        CAST(unnest(generate_series(DATE '2025-02-03', DATE '2025-06-23', INTERVAL 7 DAY)) AS DATE)
            AS week_start
    FROM user_events
    LEFT JOIN account_per_org USING (org_id)
    WHERE activity_date BETWEEN DATE '2025-02-03' AND DATE '2025-06-29'
    GROUP BY distinct_id, account_segment
),
states AS (
    SELECT
        *,
        week_start IN active_in AS is_active,
        (week_start - 7) IN active_in AS was_active,
        week_start = list_min(active_in) AS is_new
    FROM user_weeks
)
SELECT
    week_start,
    account_segment,
    count(*) FILTER (is_active) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_users,
    count(*) FILTER (NOT is_active) AS lapsed_users
FROM states
WHERE is_active OR was_active
GROUP BY ALL
