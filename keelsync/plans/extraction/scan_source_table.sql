SELECT * FROM src_events
