-- DuckDB's JSON reader forgives trailing commas and takes the first of repeated keys. Lines of
-- that kind are tested against Python's reader instead.
WITH objects AS (
    SELECT line_id, line, if(try(json_type(line)) = 'OBJECT', line, NULL) AS content
    FROM event_feed_lines
),
fields AS (
    SELECT
        *,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)' AS iso,
        content ->> 'timestamp' AS happened_text,
        content ->> '_airbyte_extracted_at' AS extracted_text,
        if(regexp_full_match(happened_text, iso), try_cast(happened_text AS TIMESTAMPTZ), NULL)
            AS happened,
        if(regexp_full_match(extracted_text, iso), try_cast(extracted_text AS TIMESTAMPTZ), NULL)
            AS extracted,
        CASE
            WHEN regexp_full_match(line, '[\s\pZ]*') THEN 'blank'
            WHEN content IS NULL THEN 'malformed'
            WHEN coalesce(content ->> 'uuid', '') = '' THEN 'no_uuid'
            WHEN extracted IS NULL THEN 'bad_time'
            WHEN happened_text IS NOT NULL AND happened IS NULL THEN 'bad_time'
            ELSE 'loaded'
        END AS status
    FROM objects
),
loaded AS (
    SELECT
        line_id,
        content ->> 'uuid' AS uuid,
        content ->> 'event' AS event,
        content ->> 'distinct_id' AS distinct_id,
        make_timestamp(epoch_us(happened)) AS "timestamp",
        content ->> 'properties' AS properties,
        content ->> 'team_id' AS team_id,
        make_timestamp(epoch_us(extracted)) AS _airbyte_extracted_at,
        (CAST(content -> '$._airbyte_meta.changes' AS VARCHAR) NOT IN ('null', '[]')) IS TRUE
            AS is_flagged
    FROM fields
    WHERE status = 'loaded'
)
SELECT line_id, status, loaded.* EXCLUDE (line_id)
FROM fields
LEFT JOIN loaded USING (line_id)
