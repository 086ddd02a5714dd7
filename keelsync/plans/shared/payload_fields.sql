-- The top-level fields of source payloads that are JSON objects. Of repeated names the last counts.
SELECT event_id, client_id, updated_ts, f.key AS name, f.type AS kind, f.value ->> '$' AS text
FROM src_events,
     LATERAL json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) f
QUALIFY row_number() OVER (PARTITION BY event_id, f.key ORDER BY f.id DESC) = 1
