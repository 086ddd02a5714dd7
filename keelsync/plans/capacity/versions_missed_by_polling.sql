WITH versions AS (
    SELECT event_id, updated_ts, updated_ts < max(updated_ts) OVER (
        PARTITION BY event_id, time_bucket(INTERVAL 20 MINUTES, updated_ts)
    ) AS is_missed
    FROM (SELECT DISTINCT event_id, updated_ts FROM event_feed)
    WHERE event_id IS NOT NULL AND updated_ts IS NOT NULL
)
SELECT updated_ts::DATE AS updated_date, count(*) AS version_count,
       count(*) FILTER (is_missed) AS missed_versions,
       count(DISTINCT event_id) FILTER (is_missed) AS affected_events
FROM versions
GROUP BY ALL
