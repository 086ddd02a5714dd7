SELECT *,
       row_number() OVER (PARTITION BY time_zone ORDER BY client_score DESC, client_id)
           AS zone_rank,
       ((zone_rank - 1) % 6 + 1)::INTEGER AS split_id,
       split_id IN (1, 4, 6) AS is_contact
FROM scored_clients
