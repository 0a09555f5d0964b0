SELECT event_id, anonymous_id, event_timestamp AS carted_at,
       coalesce(cart.customer_email, earlier) AS customer_email
FROM stitched_events cart
WHERE tracked AND event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM distinct_events e
    WHERE e.anonymous_id = cart.anonymous_id
      AND e.event_type IN ('add_to_cart', 'checkout_complete')
      AND e.event_timestamp BETWEEN cart.event_timestamp
                                AND cart.event_timestamp + INTERVAL 60 MINUTE
      AND (e.event_timestamp > cart.event_timestamp OR e.event_id > cart.event_id))
