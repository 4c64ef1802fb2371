-- The rows of the five weekly adoption runs, each over the deliveries known on its day.
-- uses: event_categories, sender_orgs, account_per_org
WITH known AS (
    SELECT DISTINCT ON (run_day, uuid) run_day, event, distinct_id, "timestamp"
    FROM product_events
    JOIN generate_series(DATE '2025-06-02', DATE '2025-06-30', INTERVAL 7 DAY) AS t(run_day)
        ON _airbyte_extracted_at < run_day + INTERVAL 1 DAY
    WHERE _airbyte_meta.changes IS NULL
    ORDER BY
        run_day, uuid, _airbyte_extracted_at DESC,
        "timestamp" DESC NULLS LAST, event NULLS LAST, distinct_id NULLS LAST
),
recent AS (
    SELECT
        run_day, org_id, distinct_id,
        if(event_category = 'AI Features', split_part(k.event, ':', 1), NULL) AS feature
    FROM known k
    JOIN sender_orgs USING (distinct_id)
    JOIN event_categories c ON k.event IS NOT DISTINCT FROM c.event
    WHERE "timestamp" >= run_day - INTERVAL 30 DAY
),
usage AS (
    SELECT
        run_day,
        org_id,
        list_sort(list(DISTINCT feature) FILTER (feature IS NOT NULL)) AS features,
        count(feature) AS ai_event_count,
        count(DISTINCT distinct_id) FILTER (feature IS NOT NULL) AS unique_ai_users,
        (20000 * ai_event_count + count(*)) // (2 * count(*)) * 0.01 AS share,
        0.4 * share + 3 * len(features) + 25.5 AS score
    FROM recent
    GROUP BY run_day, org_id
    HAVING ai_event_count > 0
)
SELECT
    org_id,
    o.name AS org_name,
    current_arr AS arr,
    len(features) AS distinct_ai_features,
    ai_event_count,
    unique_ai_users,
    CAST(share AS DECIMAL(18, 2)) AS ai_tickets_pct,
    array_to_string(features, ', ') AS ai_features_used,
    1 AS is_ai_adopter,
    CAST(round(score, 1) AS DECIMAL(18, 1)) AS effective_adoption_score,
    CASE
        WHEN score >= 90 THEN 'Champion'
        WHEN score >= 70 THEN 'Adopter'
        WHEN score >= 50 THEN 'Growing'
        ELSE 'At-Risk'
    END AS adoption_tier,
    run_day + INTERVAL 23 HOUR AS _loaded_at
FROM usage
LEFT JOIN account_per_org USING (org_id)
LEFT JOIN product_orgs o ON o.id = usage.org_id
