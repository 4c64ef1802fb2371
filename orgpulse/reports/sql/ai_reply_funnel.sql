-- uses: user_events
SELECT
    v.org_id,
    count(DISTINCT v.distinct_id) AS viewed_users,
    count(DISTINCT s.distinct_id) AS suggested_users,
    count(DISTINCT a.distinct_id) AS accepted_users,
    count(DISTINCT r.distinct_id) AS resolved_users,
    resolved_users / viewed_users AS conversion
FROM (
    SELECT *, "timestamp" + INTERVAL 30 MINUTE AS deadline
    FROM user_events
    WHERE event = 'issue:viewed' AND "timestamp" IS NOT NULL
) v
LEFT JOIN (FROM user_events WHERE event = 'ai_reply:suggested') s
    ON s.distinct_id = v.distinct_id AND s."timestamp" > v."timestamp" AND s."timestamp" <= deadline
LEFT JOIN (FROM user_events WHERE event = 'ai_reply:accepted') a
    ON a.distinct_id = s.distinct_id AND a."timestamp" > s."timestamp" AND a."timestamp" <= deadline
LEFT JOIN (FROM user_events WHERE event = 'issue:resolved') r
    ON r.distinct_id = a.distinct_id AND r."timestamp" > a."timestamp" AND r."timestamp" <= deadline
GROUP BY v.org_id
