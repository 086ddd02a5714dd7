-- uses: export_objects
-- The top-level fields of export lines. Of repeated names the last counts.
SELECT line_id, f.key AS name, f.type AS kind, f.value ->> '$' AS text
FROM export_objects, LATERAL json_each(object) f
QUALIFY row_number() OVER (PARTITION BY line_id, f.key ORDER BY f.id DESC) = 1
