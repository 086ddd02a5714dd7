-- Each client with rank, group and contact flag.
SELECT *,
       row_number() OVER (ORDER BY client_score DESC, client_id) AS rn,
       ((rn - 1) % 6 + 1)::INTEGER AS split_id,
       split_id IN (1, 4, 6) AS is_contact
FROM scored_clients
