-- uses: daily_measures
WITH days AS (
    SELECT *, CAST(date_trunc('week', activity_date) AS DATE) AS week_start
    FROM daily_measures
    WHERE activity_date BETWEEN DATE '2025-02-03' AND DATE '2025-06-29'
),
calendar AS (
    SELECT
        org_id,
        CAST(unnest(generate_series(min(week_start), DATE '2025-06-23', INTERVAL 7 DAY)) AS DATE)
            AS week_start
    FROM days
    GROUP BY org_id
),
weeks AS (
    SELECT
        org_id,
        week_start,
        CAST(coalesce(sum(total_event_count), 0) AS BIGINT) AS event_count,
        CAST(coalesce(sum(ai_events), 0) AS BIGINT) AS ai_events,
        count(activity_date) AS active_days
    FROM calendar
    LEFT JOIN days USING (org_id, week_start)
    GROUP BY ALL
)
SELECT
    *,
    (event_count - lag(event_count) OVER so_far) / nullif(lag(event_count) OVER so_far, 0)
        AS change_ratio,
    (week_start - max(week_start) FILTER (active_days > 0) OVER so_far) // 7 AS silent_weeks
FROM weeks
WINDOW so_far AS (PARTITION BY org_id ORDER BY week_start)
