-- uses: complete_feed
WITH states AS (
    FROM complete_feed
    QUALIFY row_number() OVER (PARTITION BY event_id, updated_ts ORDER BY delivery_id DESC) = 1
), changes AS (
    FROM states
    WINDOW by_time AS (PARTITION BY event_id ORDER BY updated_ts)
    QUALIFY event_ts IS DISTINCT FROM lag(event_ts) OVER by_time
         OR payload IS DISTINCT FROM lag(payload) OVER by_time
)
SELECT event_id, row_number() OVER by_time AS version_no, event_ts, payload,
       updated_ts AS valid_from, lead(updated_ts) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY event_id ORDER BY updated_ts)
