-- uses: sender_orgs
SELECT
    date_trunc('hour', _airbyte_extracted_at) AS sync_hour,
    count(*) AS row_count,
    count(_airbyte_meta.changes) AS flagged_rows,
    count(*) FILTER (event IS NULL) AS null_event_rows,
    count(*) FILTER ("timestamp" IS NULL) AS null_time_rows,
    count(*) FILTER (_airbyte_extracted_at > "timestamp" + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER ("timestamp" > _airbyte_extracted_at) AS future_rows,
    count(*) FILTER (org_id IS NULL) AS unresolved_rows
FROM product_events
LEFT JOIN sender_orgs USING (distinct_id)
GROUP BY ALL
