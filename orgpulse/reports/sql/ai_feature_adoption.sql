-- uses: event_org_mapping
WITH events AS (
    SELECT *, CAST(date_trunc('month', activity_date) AS DATE) AS month_start
    FROM event_org_mapping
    WHERE activity_date IS NOT NULL
),
active AS (SELECT month_start, count(DISTINCT org_id) AS active_orgs FROM events GROUP BY ALL),
uses AS (
    SELECT org_id, ai_feature_category, list(DISTINCT month_start) AS used_in
    FROM events
    GROUP BY ALL
)
SELECT
    month_start,
    ai_feature_category,
    count(*) AS event_count,
    count(DISTINCT distinct_id) AS sender_count,
    count(DISTINCT org_id) AS org_count,
    count(DISTINCT org_id) FILTER (month_start = list_min(used_in)) AS new_org_count,
    count(DISTINCT org_id) FILTER (CAST(month_start - INTERVAL 1 MONTH AS DATE) IN used_in)
        AS returning_org_count,
    org_count / any_value(active_orgs) AS org_reach
FROM events
JOIN uses USING (org_id, ai_feature_category)
JOIN active USING (month_start)
GROUP BY month_start, ai_feature_category
