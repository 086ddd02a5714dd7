-- uses: dealt_clients
WITH zones AS (
    SELECT time_zone, count(*) AS zone_clients, unnest([1, 2, 3, 4, 5, 6]) AS split_id
    FROM dealt_clients GROUP BY time_zone
), splits AS (
    SELECT split_id, count(*) AS split_clients, sum(count(*)) OVER () AS all_clients
    FROM dealt_clients GROUP BY split_id
)
SELECT time_zone, split_id, count(client_id) AS client_count,
       zone_clients * split_clients / all_clients AS expected_count,
       client_count / expected_count AS count_ratio
FROM zones JOIN splits USING (split_id) LEFT JOIN dealt_clients USING (time_zone, split_id)
GROUP BY time_zone, split_id, zone_clients, split_clients, all_clients
