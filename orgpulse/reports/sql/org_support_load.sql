-- uses: event_properties, sender_orgs
WITH steps AS (
    SELECT
        org_id,
        content ->> 'issue_no' AS issue_no,
        event,
        epoch_us("timestamp") - epoch_us(
            min("timestamp") FILTER (event = 'issue:opened') OVER (PARTITION BY org_id, issue_no)
        ) AS wait
    FROM event_properties
    JOIN sender_orgs USING (distinct_id)
    WHERE activity_date BETWEEN DATE '2025-06-30' - 30 AND DATE '2025-06-30'
        AND event IN ('issue:opened', 'issue:replied', 'issue:resolved')
        AND json_type(content, '$.issue_no') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
issues AS (
    SELECT
        org_id,
        min(wait) FILTER (event = 'issue:replied' AND wait >= 0) AS to_reply,
        min(wait) FILTER (event = 'issue:resolved' AND wait >= 0) AS to_resolve,
        min(wait) AS earliest
    FROM steps
    WHERE wait IS NOT NULL
    GROUP BY org_id, issue_no
)
SELECT
    org_id,
    count(*) AS opened_issues,
    count(to_reply) AS answered_issues,
    count(to_resolve) AS resolved_issues,
    count(*) FILTER (earliest < 0) AS out_of_order_issues,
    avg(to_reply) / 60e6 AS mean_minutes_to_reply,
    avg(to_resolve) / 60e6 AS mean_minutes_to_resolve
FROM issues
GROUP BY org_id
