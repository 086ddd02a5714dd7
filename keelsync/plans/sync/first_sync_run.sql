SELECT *,
       first(updated_ts) OVER newest_first AS cursor_watermark,
       first(event_id) OVER newest_first AS cursor_key
FROM (SELECT * EXCLUDE (client_id) FROM src_events ORDER BY updated_ts, event_id LIMIT 10000)
WINDOW newest_first AS (ORDER BY updated_ts DESC, event_id DESC)
