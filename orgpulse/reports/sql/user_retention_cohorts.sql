-- uses: user_events
WITH user_weeks AS (
    SELECT
        distinct_id,
        CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
        bool_or(is_ai_event = 1) AS used_ai
    FROM user_events
    WHERE activity_date BETWEEN DATE '2025-02-03' AND DATE '2025-06-29'
    GROUP BY ALL
),
followed AS (
    SELECT
        min(week_start) AS cohort_week,
        arg_min(used_ai, week_start) AS used_ai_first_week,
        list(week_start) AS active_in,
        CAST(unnest(generate_series(0, (DATE '2025-06-23' - min(week_start)) // 7)) AS INT)
            AS week_number
    FROM user_weeks
    GROUP BY distinct_id
)
SELECT
    cohort_week,
    used_ai_first_week,
    week_number,
    count(*) AS cohort_size,
    count(*) FILTER ((cohort_week + 7 * week_number) IN active_in) AS active_users,
    active_users / cohort_size AS retention
FROM followed
GROUP BY cohort_week, used_ai_first_week, week_number
