SELECT event_id, count(*) AS cnt FROM replica_events GROUP BY ALL HAVING cnt > 1
ORDER BY event_id NULLS LAST
LIMIT 10
