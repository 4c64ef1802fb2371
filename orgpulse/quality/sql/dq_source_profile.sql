-- Every source also gives a row that is not counted, so that an empty table keeps its columns.
WITH events AS (
    SELECT uuid, event, distinct_id, "timestamp", properties, team_id FROM product_events
),
texts(source_table, counted, content) AS (
    SELECT 'product_events', counted, to_json(t)
    FROM (VALUES (true), (false)) AS flags(counted) LEFT JOIN events t ON counted
    WHERE NOT counted OR t.uuid IS NOT NULL
    UNION ALL
    SELECT 'product_users', counted, to_json(t)
    FROM (VALUES (true), (false)) AS flags(counted) LEFT JOIN product_users t ON counted
    WHERE NOT counted OR t.id IS NOT NULL
    UNION ALL
    SELECT 'product_orgs', counted, to_json(t)
    FROM (VALUES (true), (false)) AS flags(counted) LEFT JOIN product_orgs t ON counted
    WHERE NOT counted OR t.id IS NOT NULL
    UNION ALL
    SELECT 'crm_accounts', counted, to_json(t)
    FROM (VALUES (true), (false)) AS flags(counted) LEFT JOIN crm_accounts t ON counted
    WHERE NOT counted OR t.id IS NOT NULL
),
cells AS (
    SELECT
        source_table,
        counted,
        column_name,
        if(CAST(content -> column_name AS VARCHAR) = '-0.0', '0.0', content ->> column_name) AS cell
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM texts)
)
SELECT
    source_table,
    column_name,
    count(*) FILTER (counted) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY source_table, column_name
