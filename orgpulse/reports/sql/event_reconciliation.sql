-- uses: event_org_mapping
WITH fates AS (
    SELECT
        CAST(_airbyte_extracted_at AS DATE) AS extraction_date,
        CASE
            WHEN _airbyte_meta.changes IS NOT NULL THEN 'flagged'
            WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN uuid IN (SELECT uuid FROM event_org_mapping) THEN 'mapped'
            ELSE 'unresolved'
        END AS fate
    FROM product_events
    WINDOW newest_first AS (
        PARTITION BY uuid, _airbyte_meta.changes IS NULL ORDER BY _airbyte_extracted_at DESC
    )
)
SELECT
    extraction_date,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'flagged') AS flagged_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'unresolved') AS unresolved_events,
    count(*) FILTER (fate = 'mapped') AS mapped_events
FROM fates
GROUP BY ALL
