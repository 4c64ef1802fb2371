-- uses: timed_event_versions
WITH suggestions AS (
    SELECT
        CAST(s."timestamp" AS DATE) AS activity_date,
        regexp_replace(s.event, ':suggested$', '') AS ai_feature,
        EXISTS (
            FROM timed_event_versions a
            WHERE a.distinct_id = s.distinct_id
                AND a.event = regexp_replace(s.event, ':suggested$', ':accepted')
                AND a."timestamp" BETWEEN s."timestamp" AND s."timestamp" + INTERVAL 10 MINUTE
        ) AS accepted
    FROM timed_event_versions s
    WHERE starts_with(s.event, 'ai_')
        AND ends_with(s.event, ':suggested')
        AND NOT starts_with(s.distinct_id, 'org-')
)
SELECT
    activity_date,
    ai_feature,
    count(*) AS suggestions,
    count(*) FILTER (accepted) AS accepted_suggestions,
    count(*) FILTER (accepted) / count(*) AS acceptance_rate
FROM suggestions
GROUP BY ALL
