-- uses: daily_measures
SELECT
    max(activity_date) AS latest_date,
    (latest_date IN (DATE '2025-06-29', DATE '2025-06-30')) IS TRUE AS is_fresh,
    max(activity_date) FILTER (activity_date <= DATE '2025-06-30') AS latest_past_date,
    count(*) FILTER (activity_date > DATE '2025-06-30') AS future_rows,
    count(*) FILTER (org_id IS NULL) AS null_org_count
FROM daily_measures
