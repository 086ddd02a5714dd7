-- uses: dealt_clients
SELECT * EXCLUDE (is_contact) FROM dealt_clients
