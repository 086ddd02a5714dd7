-- uses: dealt_clients, placed_orders
WITH buyers AS (
    SELECT (10 * (rn - 1) // count(*) OVER () + 1)::INTEGER AS decile, is_contact,
           (EXISTS (FROM placed_orders o WHERE o.client_id = c.client_id))::INTEGER AS bought
    FROM dealt_clients c
)
SELECT decile,
       count(*) FILTER (is_contact) AS contact_count,
       count(*) FILTER (NOT is_contact) AS holdout_count,
       avg(bought) FILTER (is_contact) AS contact_rate,
       avg(bought) FILTER (NOT is_contact) AS holdout_rate,
       contact_rate - holdout_rate AS effect,
       sqrt(contact_rate * (1 - contact_rate) / contact_count
            + holdout_rate * (1 - holdout_rate) / holdout_count) AS std_error
FROM buyers
GROUP BY decile
