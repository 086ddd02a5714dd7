SELECT event_id, event_ts, payload, updated_ts
FROM src_events
ORDER BY updated_ts, event_id
LIMIT 10000
