-- uses: fct_org_daily_activity
WITH mart AS (FROM fct_org_daily_activity),
outcomes(check_name, column_name, failures) AS (
    SELECT 'unique_combination', 'org_id,activity_date', count(*)
    FROM (SELECT 1 FROM mart GROUP BY org_id, activity_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'org_id', count(*) FROM mart WHERE org_id IS NULL
    UNION ALL
    SELECT 'not_null', 'activity_date', count(*) FROM mart WHERE activity_date IS NULL
    UNION ALL
    SELECT 'not_null', 'total_event_count', count(*) FROM mart WHERE total_event_count IS NULL
    UNION ALL
    SELECT 'not_null', 'unique_user_count', count(*) FROM mart WHERE unique_user_count IS NULL
    UNION ALL
    SELECT 'not_null', 'avg_events_per_user', count(*) FROM mart WHERE avg_events_per_user IS NULL
    UNION ALL
    SELECT 'accepted_range', 'activity_date', count(*)
    FROM mart WHERE activity_date NOT BETWEEN DATE '2025-06-30' - 365 AND DATE '2025-06-30'
    UNION ALL
    SELECT 'accepted_range', 'total_event_count', count(*)
    FROM mart WHERE total_event_count NOT BETWEEN 0 AND 1000000
    UNION ALL
    SELECT 'accepted_range', 'unique_user_count', count(*)
    FROM mart WHERE unique_user_count NOT BETWEEN 0 AND 50000
)
SELECT 'fct_org_daily_activity' AS model, *, failures = 0 AS passed FROM outcomes
