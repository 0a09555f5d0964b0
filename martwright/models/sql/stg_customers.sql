SELECT crm_id, clean_email(email) AS email, full_name, read_date(signup_date) AS signup_date,
       region, acquisition_channel
FROM raw_customers
