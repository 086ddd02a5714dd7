WITH records AS (
    SELECT DISTINCT delivery_id, event_id, updated_ts,
           {'watermark': updated_ts, 'key': event_id} AS pair,
           time_bucket(INTERVAL 20 MINUTES, landed_ts) AS window_start
    FROM event_feed
    WHERE event_id IS NOT NULL AND updated_ts IS NOT NULL
), cursors AS (
    SELECT window_start, max(max(pair)) OVER (
        ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS saved
    FROM records GROUP BY window_start
)
SELECT delivery_id, event_id, window_start,
       date_diff('microsecond', updated_ts, saved.watermark) / 1e6 AS behind_seconds,
       EXISTS (
           FROM records e
           WHERE e.event_id = r.event_id AND e.window_start < r.window_start
             AND e.updated_ts >= r.updated_ts
       ) AS is_harmless
FROM records r JOIN cursors USING (window_start)
WHERE saved IS NOT NULL AND pair <= saved
