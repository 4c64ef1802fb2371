-- The different unflagged versions of the events that have a time.
SELECT DISTINCT uuid, event, distinct_id, "timestamp"
FROM product_events
WHERE _airbyte_meta.changes IS NULL AND "timestamp" IS NOT NULL
