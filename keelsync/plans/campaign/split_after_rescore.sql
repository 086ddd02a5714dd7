-- uses: dealt_clients, current_scores
WITH moves AS (
    SELECT coalesce(split_id, 0) AS old_split_id, s.client_score AS new_score,
           row_number() OVER (ORDER BY coalesce(s.client_score, c.client_score) DESC, client_id)
               AS new_rank,
           ((new_rank - 1) % 6 + 1)::INTEGER AS new_split_id
    FROM dealt_clients c FULL JOIN current_scores s USING (client_id)
)
SELECT old_split_id, new_split_id, count(*) AS client_count, count(new_score) AS rescored_count,
       (old_split_id IN (1, 4, 6)) <> (new_split_id IN (1, 4, 6)) AS contact_changed
FROM moves
GROUP BY old_split_id, new_split_id
