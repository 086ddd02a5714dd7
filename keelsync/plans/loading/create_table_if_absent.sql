SELECT * FROM dst_events
