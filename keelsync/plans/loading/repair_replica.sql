SELECT *, count(*) OVER (PARTITION BY event_id) - 1 AS dropped_rows
FROM replica_events
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
  AND payload IS NOT NULL AND updated_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY updated_ts DESC, loaded_ts DESC, event_ts DESC, payload DESC
) = 1
