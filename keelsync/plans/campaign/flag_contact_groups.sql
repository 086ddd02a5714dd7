-- uses: dealt_clients
SELECT client_id, split_id, is_contact FROM dealt_clients
