-- uses: export_objects, export_fields
WITH declared AS (
    SELECT line_id, unnest(['event_id', 'event_ts', 'payload', 'updated_ts']) AS name,
           true AS wanted
    FROM export_objects WHERE object IS NOT NULL
), findings AS (
    SELECT line_id, '' AS field_name, 'not_object' AS problem
    FROM export_objects WHERE object IS NULL
    UNION ALL
    SELECT line_id, name,
           CASE WHEN wanted IS NULL THEN 'undeclared'
                WHEN kind IS NULL THEN 'absent'
                WHEN kind = 'NULL' THEN 'null'
                WHEN name = 'event_id' AND kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR name <> 'event_id' AND kind <> 'VARCHAR' THEN 'wrong_kind' END
    FROM declared FULL JOIN export_fields USING (line_id, name)
)
SELECT file_name, field_name, problem, count(*) AS bad_lines, min(line_id) AS first_line_id
FROM findings JOIN export_lines USING (line_id)
WHERE problem IS NOT NULL
GROUP BY ALL
