WITH types AS (
    SELECT event_id, CASE WHEN f.type = 'VARCHAR' THEN f.value ->> '$' END AS event_type
    FROM dst_events,
         LATERAL json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) f
    WHERE f.key = 'type'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY f.id DESC) = 1
)
SELECT d.*, client_id, event_type
FROM dst_events d LEFT JOIN src_events USING (event_id) LEFT JOIN types USING (event_id)
