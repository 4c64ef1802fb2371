-- uses: event_org_mapping, account_per_org
WITH events AS (
    SELECT
        CAST(date_trunc('month', activity_date) AS DATE) AS month_start,
        coalesce(account_segment, 'Unknown') AS account_segment,
        event_category, org_id, distinct_id,
        count(*) OVER (PARTITION BY month_start) AS month_events
    FROM event_org_mapping
    LEFT JOIN account_per_org USING (org_id)
    WHERE activity_date IS NOT NULL
)
SELECT
    CASE grouping(account_segment, event_category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'segment' ELSE 'month'
    END AS group_level,
    month_start,
    account_segment,
    event_category,
    count(*) AS event_count,
    count(DISTINCT org_id) AS org_count,
    count(DISTINCT distinct_id) AS sender_count,
    count(*) / any_value(month_events) AS share_of_month
FROM events
GROUP BY month_start, ROLLUP (account_segment, event_category)
