-- uses: dealt_clients, placed_orders
SELECT split_id, is_contact,
       count(DISTINCT c.client_id) AS client_count,
       count(e.event_id) AS event_count,
       count(o.event_id) AS order_count,
       count(DISTINCT o.client_id) AS buyer_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM dealt_clients c
LEFT JOIN src_events e ON e.client_id = c.client_id
LEFT JOIN placed_orders o ON o.event_id = e.event_id
GROUP BY split_id, is_contact
