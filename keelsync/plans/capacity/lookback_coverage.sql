-- uses: late_arrival_audit
WITH counted AS (
    SELECT lookback_hours,
           (SELECT count(*) FROM late_arrival_audit WHERE NOT is_harmless) AS harmful_records,
           count(delivery_id) AS recovered_records
    FROM unnest([1, 3, 6, 12, 24, 72, 168]) lengths(lookback_hours)
    LEFT JOIN late_arrival_audit ON NOT is_harmless AND behind_seconds <= lookback_hours * 3600
    GROUP BY lookback_hours
)
SELECT *, recovered_records / nullif(harmful_records, 0) AS recovered_share FROM counted
