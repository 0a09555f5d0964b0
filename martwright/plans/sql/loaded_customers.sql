SELECT f[1] AS crm_id, f[2] AS email, f[3] AS full_name, f[4] AS signup_date, f[5] AS region,
       f[6] AS acquisition_channel
FROM (SELECT DISTINCT fields AS f FROM csv_verdicts
      WHERE source_table = 'raw_customers' AND reject_reason IS NULL)
QUALIFY count(f[1]) OVER (PARTITION BY f[1]) = 1
