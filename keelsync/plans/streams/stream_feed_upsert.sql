-- uses: complete_feed
SELECT event_id, event_ts, payload, updated_ts, delivery_id
FROM complete_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_ts DESC, delivery_id DESC) = 1
