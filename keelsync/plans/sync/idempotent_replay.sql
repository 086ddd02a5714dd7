-- uses: backlog, cursor_steps
WITH attempts(attempt, read_from, merged_through, saved_through) AS (
    VALUES (1, 0, 0, 0), (2, 0, 10000, 0), (3, 0, 10000, 10000), (4, 10000, 20000, 20000)
), keys AS (
    SELECT b.place,
           d.event_id IS NOT NULL AS was_stored,
           d.event_ts = s.event_ts AND d.payload = s.payload AND d.updated_ts = s.updated_ts
               AS was_current
    FROM dst_events d
    FULL JOIN src_events s ON s.event_id = d.event_id
    LEFT JOIN backlog b ON b.event_id = s.event_id
)
SELECT attempt,
       (SELECT count(*) FROM backlog b WHERE b.place - read_from BETWEEN 1 AND 10000)
           AS staged_rows,
       (SELECT count(*) FROM keys k WHERE was_stored OR k.place <= merged_through)
           AS destination_rows,
       (SELECT count(*) FROM keys k WHERE was_current OR k.place <= merged_through) AS current_rows,
       cursor_watermark, cursor_key
FROM attempts JOIN cursor_steps ON place = least(saved_through, (SELECT count(*) FROM backlog))
