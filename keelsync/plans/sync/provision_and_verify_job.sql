-- uses: complete_feed
WITH seeds AS (
    SELECT DISTINCT ON (event_id) event_id, event_ts, payload, updated_ts
    FROM complete_feed ORDER BY event_id, delivery_id DESC
), source AS (
    SELECT seeds.*, client_id FROM seeds LEFT JOIN src_events USING (event_id)
    UNION ALL
    SELECT * FROM src_events ANTI JOIN seeds USING (event_id)
), first_batch AS (
    SELECT * FROM src_events ORDER BY updated_ts, event_id LIMIT 10000
), later AS (
    SELECT * FROM source
    WHERE ({'at': updated_ts, 'id': event_id}
           > (SELECT max({'at': updated_ts, 'id': event_id}) FROM first_batch)) IS NOT FALSE
), destination AS (
    SELECT * FROM later UNION ALL SELECT * FROM first_batch ANTI JOIN later USING (event_id)
), last_loaded AS (
    SELECT * FROM destination ORDER BY updated_ts DESC, event_id DESC LIMIT 1
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY updated_ts, event_id) AS row_no,
       * EXCLUDE (side),
       (SELECT updated_ts FROM last_loaded) AS cursor_watermark,
       (SELECT event_id FROM last_loaded) AS cursor_key
FROM (
    SELECT 'source' AS side, * FROM source
    UNION ALL
    SELECT 'destination', * REPLACE (NULL AS client_id) FROM destination
)
