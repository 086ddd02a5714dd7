SELECT count(*) FILTER (event_id IS NULL OR updated_ts IS NULL) AS cnt FROM replica_events
