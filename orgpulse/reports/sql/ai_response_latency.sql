-- uses: event_properties
WITH suggestions AS (
    SELECT
        event,
        if(json_type(content, '$.model') = 'VARCHAR', content ->> 'model', NULL) AS model,
        CASE
            WHEN json_type(content, '$.latency_ms') IN ('BIGINT', 'UBIGINT')
                AND try_cast(content ->> 'latency_ms' AS BIGINT) >= 0
                THEN CAST(content ->> 'latency_ms' AS BIGINT)
        END AS latency
    FROM event_properties
    WHERE starts_with(event, 'ai_') AND ends_with(event, ':suggested')
),
groups AS (
    SELECT
        event,
        model,
        count(*) AS event_count,
        count(latency) AS timed_events,
        list(latency ORDER BY latency NULLS LAST) AS ascending
    FROM suggestions
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ascending),
    ascending[(50 * timed_events + 99) // 100] AS p50_ms,
    ascending[(95 * timed_events + 99) // 100] AS p95_ms,
    ascending[(99 * timed_events + 99) // 100] AS p99_ms
FROM groups
