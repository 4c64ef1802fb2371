-- uses: event_feed_load
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (status = 'loaded') AS loaded_lines,
    count(*) FILTER (status <> 'loaded') AS rejected_lines,
    count(*) FILTER (is_flagged) AS flagged_lines,
    count(DISTINCT uuid) FILTER (is_known) AS known_events,
    count(DISTINCT uuid) FILTER (NOT is_known) AS new_events,
    min(_airbyte_extracted_at) AS first_extracted_at,
    max(_airbyte_extracted_at) AS last_extracted_at
FROM (SELECT *, uuid IN (SELECT uuid FROM product_events) AS is_known FROM event_feed_load)
JOIN event_feed_lines USING (line_id)
GROUP BY file_name
