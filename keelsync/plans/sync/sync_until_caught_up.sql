-- uses: backlog, cursor_steps
WITH sizing AS (
    SELECT count(*) AS pending, greatest(10000, (pending + 4) // 5) AS size FROM backlog
), runs AS (
    SELECT run_no, least((run_no - 1) * size, pending) AS start,
           least(run_no * size, pending) AS stop
    FROM sizing, LATERAL generate_series(1, (pending + size - 1) // size + 1) numbers(run_no)
), new_rows AS (
    SELECT place FROM backlog ANTI JOIN dst_events USING (event_id)
)
SELECT run_no::INTEGER AS run_no,
       stop - start AS loaded_rows,
       (SELECT count(*) FROM new_rows n WHERE n.place > start AND n.place <= stop) AS inserted_rows,
       (SELECT count(*) FROM dst_events)
           + (SELECT count(*) FROM new_rows n WHERE n.place <= stop) AS destination_rows,
       cursor_watermark, cursor_key
FROM runs JOIN cursor_steps ON place = stop
