-- uses: dealt_clients
SELECT split_id, is_contact, count(*) AS client_count,
       min(client_score) AS min_score, max(client_score) AS max_score,
       avg(client_score) AS mean_score,
       list(client_score ORDER BY client_score)[(count(*) + 1) // 2] AS median_score,
       stddev_samp(client_score) AS stddev_score
FROM dealt_clients
GROUP BY split_id, is_contact
