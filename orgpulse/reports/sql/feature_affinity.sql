-- uses: user_events
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY event) AS users
    FROM (
        SELECT DISTINCT distinct_id, event
        FROM user_events
        WHERE event IS NOT NULL AND activity_date >= DATE '2025-06-30' - 90
    )
)
SELECT
    a.event AS event_a,
    b.event AS event_b,
    a.users AS users_a,
    b.users AS users_b,
    count(*) AS users_both,
    count(*) / (a.users + b.users - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT distinct_id) FROM uses) / (a.users * b.users) AS lift
FROM uses a
JOIN uses b ON a.distinct_id = b.distinct_id AND a.event < b.event
GROUP BY a.event, b.event, a.users, b.users
HAVING count(*) >= 5
