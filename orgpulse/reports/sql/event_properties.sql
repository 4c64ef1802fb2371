-- The staged events with their properties, which are also given as `content` if they are an object.
-- uses: stg_product_events
SELECT s.*, properties, if(try(json_type(properties)) = 'OBJECT', properties, NULL) AS content
FROM stg_product_events s
JOIN winning_deliveries USING (uuid)
