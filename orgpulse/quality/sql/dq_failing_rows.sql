-- uses: stg_product_events, daily_measures, fct_customer_ai_adoption_30d
WITH failing(model, check_name, column_name, row_id, activity_date) AS (
    SELECT 'stg_product_events', 'not_null', 'event', uuid, activity_date
    FROM stg_product_events WHERE event IS NULL
    UNION ALL
    SELECT 'stg_product_events', 'not_null', 'activity_date', uuid, activity_date
    FROM stg_product_events WHERE activity_date IS NULL
    UNION ALL
    SELECT 'fct_org_daily_activity', 'not_null', 'activity_date', org_id, activity_date
    FROM daily_measures WHERE activity_date IS NULL
    UNION ALL
    SELECT 'fct_org_daily_activity', 'accepted_range', 'activity_date', org_id, activity_date
    FROM daily_measures
    WHERE activity_date NOT BETWEEN DATE '2025-06-30' - 365 AND DATE '2025-06-30'
    UNION ALL
    SELECT 'fct_org_daily_activity', 'accepted_range', 'total_event_count', org_id, activity_date
    FROM daily_measures WHERE total_event_count NOT BETWEEN 0 AND 1000000
    UNION ALL
    SELECT 'fct_org_daily_activity', 'accepted_range', 'unique_user_count', org_id, activity_date
    FROM daily_measures WHERE unique_user_count NOT BETWEEN 0 AND 50000
    UNION ALL
    SELECT
        'fct_customer_ai_adoption_30d', 'accepted_range', 'effective_adoption_score', org_id, NULL
    FROM fct_customer_ai_adoption_30d WHERE effective_adoption_score NOT BETWEEN 0 AND 100
)
SELECT * FROM failing
