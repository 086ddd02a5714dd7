-- uses: dealt_clients
SELECT * EXCLUDE (rn) FROM dealt_clients ORDER BY is_contact DESC, rn
