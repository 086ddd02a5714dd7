-- uses: dealt_clients
SELECT * EXCLUDE (split_id, is_contact) FROM dealt_clients
