-- uses: dealt_clients
SELECT * EXCLUDE (rn, is_contact),
       row_number() OVER (PARTITION BY time_zone ORDER BY rn) AS call_order
FROM dealt_clients
WHERE is_contact
