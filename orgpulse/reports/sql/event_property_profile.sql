-- uses: event_properties
WITH members AS (
    SELECT
        event_category,
        unnest(json_keys(content)) AS property_key,
        unnest(json_type(content, '$.*')) AS kind
    FROM event_properties
),
typed(event_category, property_key, value_type) AS (
    SELECT
        event_category,
        property_key,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END
    FROM members
    UNION ALL
    SELECT
        event_category,
        NULL,
        if(properties IS NULL, 'missing', if(content IS NULL, 'invalid', 'empty'))
    FROM event_properties
    WHERE coalesce(len(json_keys(content)), 0) = 0
),
totals AS (SELECT event_category, count(*) AS events FROM event_properties GROUP BY ALL)
SELECT
    event_category,
    property_key,
    value_type,
    count(*) AS event_count,
    count(*) / any_value(events) AS share_of_category
FROM typed
JOIN totals USING (event_category)
GROUP BY ALL
