SELECT *
FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no, reject_reason) FROM load_orders_csv)
QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1
