-- uses: fct_org_daily_activity
WITH usage AS (
    SELECT
        org_id,
        account_segment,
        CAST(sum(total_event_count) AS BIGINT) AS event_count,
        sum(ai_events) / sum(total_event_count) AS ai_share
    FROM fct_org_daily_activity
    WHERE activity_date >= DATE '2025-06-30' - 30
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER peers AS peer_count,
    percent_rank() OVER (peers ORDER BY event_count) AS event_percentile,
    percent_rank() OVER (peers ORDER BY ai_share) AS ai_percentile,
    median(event_count) OVER peers AS segment_median_events
FROM usage
WINDOW peers AS (PARTITION BY account_segment)
