SELECT DISTINCT event_id, event_ts, payload, updated_ts
FROM event_feed
WHERE event_id IS NOT NULL AND updated_ts IS NOT NULL
