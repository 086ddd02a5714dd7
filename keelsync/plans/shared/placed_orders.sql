-- uses: payload_fields
-- The source's orders, each with its amount in cents where that is a plausible number.
SELECT event_id, client_id,
       max(CASE WHEN abs(try_cast(text AS DECIMAL(38, 20))) < 1000000000
                THEN try_cast(text AS DECIMAL(20, 2)) END)
           FILTER (name = 'amount' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS amount
FROM payload_fields
GROUP BY ALL
HAVING bool_or(name = 'type' AND kind = 'VARCHAR' AND text = 'order')
