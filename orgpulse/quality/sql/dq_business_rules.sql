-- uses: fct_org_daily_activity
WITH mart AS (FROM fct_org_daily_activity),
outcomes(check_name, column_name, failures) AS (
    SELECT 'unique_combination', 'org_id,activity_date', count(*)
    FROM (SELECT 1 FROM mart GROUP BY org_id, activity_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'covers_categories', 'total_event_count', count(*)
    FROM mart WHERE issue_events + ai_events + frontend_events + kb_events > total_event_count
    UNION ALL
    SELECT 'within_total', 'top_event_count', count(*)
    FROM mart WHERE top_event_count > total_event_count
    UNION ALL
    SELECT 'within_total', 'unique_user_count', count(*)
    FROM mart WHERE unique_user_count NOT BETWEEN 1 AND total_event_count
    UNION ALL
    SELECT 'within_seats', 'unique_user_count', count(*)
    FROM mart
    WHERE unique_user_count
        > (SELECT count(*) + 1 FROM product_users WHERE organization_id = org_id)
    UNION ALL
    SELECT 'after_creation', 'activity_date', count(*)
    FROM mart WHERE activity_date < CAST(org_created_date AS DATE)
    UNION ALL
    SELECT 'not_negative', 'current_arr', count(*) FROM mart WHERE current_arr < 0
    UNION ALL
    SELECT 'within_revenue', 'current_arr', count(*) FROM mart WHERE current_arr > annualrevenue
    UNION ALL
    SELECT 'follows_arr', 'is_paying_customer', count(*)
    FROM mart WHERE is_paying_customer <> ((current_arr > 0) IS TRUE)
)
SELECT 'fct_org_daily_activity' AS model, *, failures = 0 AS passed FROM outcomes
