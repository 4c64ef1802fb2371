SELECT
    uuid,
    count(*) AS deliveries,
    count(*) FILTER (flagged) AS flagged_deliveries,
    count(DISTINCT (event, distinct_id, "timestamp")) FILTER (NOT flagged) AS versions,
    count(DISTINCT CAST("timestamp" AS DATE)) FILTER (NOT flagged) AS activity_dates,
    CASE
        WHEN bool_and(flagged) THEN 'deleted'
        WHEN max(_airbyte_extracted_at) > max(_airbyte_extracted_at) FILTER (NOT flagged)
            THEN 'survives_delete'
        ELSE 'kept'
    END AS outcome
FROM (SELECT *, _airbyte_meta.changes IS NOT NULL AS flagged FROM product_events)
GROUP BY uuid
HAVING deliveries > 1 OR flagged_deliveries > 0
