-- A mart row counts towards five weeks of check dates: in the volume, then in the baseline.
-- uses: daily_measures
WITH volumes AS (
    SELECT
        org_id,
        activity_date + CAST(age AS INT) AS check_date,
        CAST(sum(if(age < 7, total_event_count, 0)) AS BIGINT) AS volume,
        list_median([
            sum(if(age // 7 = 1, total_event_count, 0)),
            sum(if(age // 7 = 2, total_event_count, 0)),
            sum(if(age // 7 = 3, total_event_count, 0)),
            sum(if(age // 7 = 4, total_event_count, 0))
        ]) AS baseline
    FROM (SELECT *, unnest(range(35)) AS age FROM daily_measures)
    GROUP BY org_id, check_date
)
SELECT *, if(volume > baseline, 'spike', 'drop') AS direction
FROM volumes
WHERE check_date BETWEEN DATE '2025-03-07' AND DATE '2025-06-30'
    AND baseline >= 20
    AND volume NOT BETWEEN baseline / 4 AND baseline * 4
