SELECT * EXCLUDE (address) REPLACE (if(address IS NULL, customer_email, NULL) AS customer_email)
FROM raw_orders
LEFT JOIN erased_addresses ON address = clean_email(customer_email)
