-- uses: stg_product_events, sender_orgs
SELECT
    uuid, org_id, event, distinct_id, "timestamp", activity_date, event_source, event_category,
    CAST(event_category = 'AI Features' AS INTEGER) AS is_ai_event,
    if(event_category = 'AI Features', split_part(event, ':', 1), NULL) AS ai_feature_category
FROM stg_product_events
JOIN sender_orgs USING (distinct_id)
