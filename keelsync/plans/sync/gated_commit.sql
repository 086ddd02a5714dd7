-- uses: batch, cursor_steps
WITH merged AS (
    SELECT 'dst_events' AS name, event_id, coalesce(b.updated_ts, d.updated_ts) AS updated_ts
    FROM dst_events d FULL JOIN batch b USING (event_id)
    UNION ALL
    SELECT 'replica_events', event_id, coalesce(b.updated_ts, d.updated_ts)
    FROM replica_events d FULL JOIN batch b USING (event_id)
), repeated AS (
    SELECT name FROM merged GROUP BY name, event_id HAVING count(*) > 1
), counted AS (
    SELECT destination,
           (SELECT count(*) FROM batch) AS loaded_rows,
           (SELECT count(*) FROM merged WHERE name = destination) AS destination_rows,
           (SELECT count(*) FROM repeated WHERE name = destination) AS duplicate_keys,
           (SELECT count(*) FROM merged
            WHERE name = destination AND (event_id IS NULL OR updated_ts IS NULL)) AS null_rows
    FROM (VALUES ('dst_events'), ('replica_events')) names(destination)
), with_verdicts AS (
    SELECT *,
           CASE WHEN duplicate_keys > 0 THEN 'duplicate_keys'
                WHEN null_rows > 0 THEN 'null_rows' ELSE 'passed' END AS verdict
    FROM counted
)
SELECT * EXCLUDE (place)
FROM with_verdicts JOIN cursor_steps ON place = if(verdict = 'passed', loaded_rows, 0)
