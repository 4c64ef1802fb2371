-- The events that people sent and that belong to an organization.
-- uses: event_org_mapping
SELECT * FROM event_org_mapping WHERE event_source = 'user_level'
