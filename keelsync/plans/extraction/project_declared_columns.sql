SELECT event_id, event_ts, payload, updated_ts FROM src_events
