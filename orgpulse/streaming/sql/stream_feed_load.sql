-- uses: event_feed_load
SELECT file_name, status, count(*) AS line_count, count(DISTINCT uuid) AS distinct_events
FROM event_feed_load
JOIN event_feed_lines USING (line_id)
GROUP BY ALL
