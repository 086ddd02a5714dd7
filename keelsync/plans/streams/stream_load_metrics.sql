WITH records AS (
    SELECT *, date_diff('microsecond', updated_ts, landed_ts) / 1e6 AS lag_seconds FROM event_feed
)
SELECT time_bucket(INTERVAL 20 MINUTES, landed_ts) AS window_start,
       count(*) AS record_count,
       count(*) FILTER (
           event_id IS NULL OR event_ts IS NULL OR payload IS NULL OR updated_ts IS NULL
       ) AS incomplete_records,
       count(*) FILTER (lag_seconds > 1200) AS slow_records,
       max(lag_seconds) AS max_lag_seconds,
       max(updated_ts) AS max_watermark
FROM records
GROUP BY ALL
