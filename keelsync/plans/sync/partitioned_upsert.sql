-- uses: backlog, caught_up
WITH both_states AS (
    SELECT updated_ts, false AS is_after, event_id IN (SELECT event_id FROM backlog) AS in_batch
    FROM dst_events
    UNION ALL
    SELECT updated_ts, true, in_batch FROM caught_up
)
SELECT updated_ts::DATE AS updated_date,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (NOT is_after AND in_batch) AS removed_rows,
       count(*) FILTER (is_after AND in_batch) AS added_rows,
       count(*) FILTER (is_after) AS rows_after,
       bool_or(in_batch) AS is_touched
FROM both_states
GROUP BY ALL
