-- uses: sender_orgs
WITH signs AS (
    SELECT
        org_id,
        "timestamp" AS silent_since,
        lead("timestamp") OVER (PARTITION BY org_id ORDER BY "timestamp") AS resumed_at,
        epoch_us(coalesce(resumed_at, TIMESTAMP '2025-07-01')) - epoch_us("timestamp") AS micros
    FROM product_events
    JOIN sender_orgs USING (distinct_id)
    WHERE _airbyte_meta.changes IS NULL
        AND "timestamp" >= TIMESTAMP '2025-02-01'
        AND "timestamp" < TIMESTAMP '2025-07-01'
)
SELECT org_id, silent_since, resumed_at, micros // 86400000000 AS silent_days
FROM signs
WHERE micros > 7 * 86400000000
