WITH counted AS (
    SELECT 'dst_events' AS table_name, count(*) AS total_rows,
           (SELECT count(*) FROM (SELECT 1 FROM dst_events GROUP BY event_id HAVING count(*) > 1))
               AS duplicate_keys,
           count(*) FILTER (event_id IS NULL OR updated_ts IS NULL) AS null_rows
    FROM dst_events
    UNION ALL
    SELECT 'replica_events', count(*),
           (SELECT count(*)
            FROM (SELECT 1 FROM replica_events GROUP BY event_id HAVING count(*) > 1)),
           count(*) FILTER (event_id IS NULL OR updated_ts IS NULL)
    FROM replica_events
)
SELECT *,
       CASE WHEN duplicate_keys > 0 THEN 'duplicate_keys'
            WHEN null_rows > 0 THEN 'null_rows' ELSE 'passed' END AS verdict
FROM counted
