-- uses: user_events
WITH user_days AS (SELECT DISTINCT org_id, activity_date, distinct_id FROM user_events)
SELECT
    d.org_id,
    d.activity_date,
    count(DISTINCT distinct_id) FILTER (u.activity_date = d.activity_date) AS daily_users,
    count(DISTINCT distinct_id) FILTER (u.activity_date > d.activity_date - 7) AS weekly_users,
    count(DISTINCT distinct_id) AS monthly_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT org_id, activity_date FROM user_days) d
JOIN user_days u
    ON u.org_id = d.org_id AND u.activity_date BETWEEN d.activity_date - 29 AND d.activity_date
GROUP BY d.org_id, d.activity_date
