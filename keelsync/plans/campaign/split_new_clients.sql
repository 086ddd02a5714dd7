-- uses: current_scores
WITH everyone AS (
    SELECT *, false AS is_new FROM scored_clients
    UNION ALL
    SELECT *, true FROM current_scores ANTI JOIN scored_clients USING (client_id)
)
SELECT client_id, client_score, time_zone,
       ((row_number() OVER (ORDER BY is_new, client_score DESC, client_id) - 1) % 6 + 1)::INTEGER
           AS split_id,
       split_id IN (1, 4, 6) AS is_contact, is_new
FROM everyone
