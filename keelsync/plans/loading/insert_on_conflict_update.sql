-- uses: current_scores
SELECT coalesce(c.client_id, s.client_id) AS client_id,
       coalesce(s.client_score, c.client_score) AS client_score,
       coalesce(c.time_zone, s.time_zone) AS time_zone,
       CASE WHEN c.client_id IS NULL THEN 'inserted'
            WHEN s.client_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM scored_clients c FULL JOIN current_scores s ON s.client_id = c.client_id
