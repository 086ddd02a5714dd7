-- uses: complete_feed
WITH polls(poll_no, polled_ts) AS (
    VALUES (1, TIMESTAMP '2026-03-07'), (2, TIMESTAMP '2026-03-14'),
           (3, TIMESTAMP '2026-03-21'), (4, TIMESTAMP 'infinity')
), sources AS (
    SELECT poll_no, event_id, event_ts, payload, updated_ts,
           {'watermark': updated_ts, 'key': event_id} AS pair
    FROM polls JOIN complete_feed ON landed_ts < polled_ts
    QUALIFY row_number() OVER (
        PARTITION BY poll_no, event_id ORDER BY updated_ts DESC, delivery_id DESC
    ) = 1
), cursors AS (
    SELECT poll_no, max(max(pair)) OVER (
        ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS saved
    FROM sources GROUP BY poll_no
), stored AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS times_loaded
    FROM sources JOIN cursors USING (poll_no)
    WHERE saved IS NULL OR pair > saved
    QUALIFY poll_no = max(poll_no) OVER (PARTITION BY event_id)
)
SELECT event_id, d.event_ts, d.payload, d.updated_ts, d.poll_no AS last_round,
       coalesce(times_loaded, 0)::INTEGER AS times_loaded,
       (d.event_ts = s.event_ts AND d.payload = s.payload AND d.updated_ts = s.updated_ts) IS TRUE
           AS is_current
FROM sources s LEFT JOIN stored d USING (event_id)
WHERE s.poll_no = 4
