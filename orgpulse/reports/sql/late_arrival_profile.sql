-- uses: winning_deliveries
WITH lags AS (
    SELECT
        CAST(CAST(_airbyte_extracted_at AS DATE) - CAST("timestamp" AS DATE) AS INT) AS lag_days,
        count(*) AS event_count,
        count(DISTINCT CAST("timestamp" AS DATE)) AS activity_dates
    FROM winning_deliveries
    WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(event_count) OVER (ORDER BY lag_days) / sum(event_count) OVER () AS cumulative_share
FROM lags
