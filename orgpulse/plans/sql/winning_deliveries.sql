-- Each event's unflagged delivery that was extracted last, with all its raw columns.
SELECT DISTINCT ON (uuid) *
FROM product_events
WHERE _airbyte_meta.changes IS NULL
ORDER BY
    uuid,
    _airbyte_extracted_at DESC,
    "timestamp" DESC NULLS LAST,
    event NULLS LAST,
    distinct_id NULLS LAST,
    properties NULLS LAST
