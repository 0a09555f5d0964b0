SELECT file_name, line_no, f[1] AS order_id, f[2] AS customer_email, f[3] AS order_timestamp,
       f[4]::DOUBLE AS gross_amount, f[5]::DOUBLE AS discount_amount, f[6]::DOUBLE AS net_amount,
       f[7] AS channel, f[8] AS status, reject_reason
FROM (SELECT *, if(reject_reason IS NULL, fields, NULL) AS f FROM csv_verdicts)
WHERE source_table = 'raw_orders'
