-- uses: current_scores
WITH everyone AS (
    SELECT * FROM current_scores
    UNION ALL
    SELECT * FROM scored_clients ANTI JOIN current_scores USING (client_id)
)
SELECT *,
       ((row_number() OVER (ORDER BY client_score DESC, client_id) - 1) % 6 + 1)::INTEGER
           AS split_id,
       split_id IN (1, 4, 6) AS is_contact
FROM everyone
