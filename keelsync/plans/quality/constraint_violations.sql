WITH feed_nulls AS (
    SELECT count(*) - count(COLUMNS(['event_id', 'event_ts', 'payload', 'updated_ts']))
    FROM event_feed
), score_nulls AS (
    SELECT count(*) - count(COLUMNS(['client_id', 'client_score', 'time_zone']))
    FROM client_rescores
)
SELECT 'event_feed' AS table_name, 'not_null' AS rule, name AS column_name, value AS violations
FROM (UNPIVOT feed_nulls ON COLUMNS(*))
UNION ALL
SELECT 'client_rescores', 'not_null', name, value FROM (UNPIVOT score_nulls ON COLUMNS(*))
UNION ALL
SELECT 'event_feed', 'primary_key', 'event_id', count(*)
FROM (SELECT 1 FROM event_feed GROUP BY event_id HAVING count(*) > 1)
UNION ALL
SELECT 'client_rescores', 'primary_key', 'client_id', count(*)
FROM (SELECT 1 FROM client_rescores GROUP BY client_id HAVING count(*) > 1)
