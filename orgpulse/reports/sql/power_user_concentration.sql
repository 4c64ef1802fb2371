-- uses: user_events
WITH users AS (
    SELECT
        org_id,
        distinct_id,
        count(*) AS events,
        row_number() OVER busiest_first AS place,
        sum(count(*)) OVER busiest_first AS so_far,
        sum(count(*)) OVER (PARTITION BY org_id) AS total
    FROM user_events
    WHERE activity_date >= DATE '2025-06-30' - 30
    GROUP BY org_id, distinct_id
    WINDOW busiest_first AS (PARTITION BY org_id ORDER BY count(*) DESC, distinct_id)
)
SELECT
    org_id,
    CAST(sum(events) AS BIGINT) AS event_count,
    count(*) AS active_users,
    arg_min(distinct_id, place) AS top_user_id,
    max(events) / sum(events) AS top_user_share,
    min(place) FILTER (5 * so_far >= 4 * total) AS users_for_80_pct
FROM users
GROUP BY org_id
