SELECT anonymous_id, session_start, session_end, date_key, customer_email,
       min(customer_key) AS customer_key, event_count, page_count, landing_url, converted
FROM visits
LEFT JOIN dim_date ON date_day = session_start::DATE
LEFT JOIN dim_customer ON email = customer_email AND (
    is_guest
    OR session_start::DATE BETWEEN tier_valid_from AND coalesce(tier_valid_to, DATE 'infinity'))
GROUP BY ALL
