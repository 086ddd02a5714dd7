-- The newest complete incoming row of each client.
SELECT client_id, client_score, time_zone FROM client_rescores
WHERE client_id IS NOT NULL AND client_score IS NOT NULL AND time_zone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY scored_ts DESC, rescore_id DESC) = 1
