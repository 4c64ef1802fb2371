-- uses: dq_staging_report, dq_daily_mart_report
WITH sizes(model, row_count) AS (
    SELECT 'stg_product_events', count(*) FROM stg_product_events
    UNION ALL SELECT 'stg_users', count(*) FROM stg_users
    UNION ALL SELECT 'dim_organizations', count(*) FROM dim_organizations
    UNION ALL SELECT 'fct_org_daily_activity', count(*) FROM fct_org_daily_activity
)
SELECT model, row_count, count(*) AS checks, count(*) FILTER (failures > 0) AS failed_checks
FROM (FROM dq_staging_report UNION ALL FROM dq_daily_mart_report)
JOIN sizes USING (model)
GROUP BY ALL
