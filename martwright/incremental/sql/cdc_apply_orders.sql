SELECT * EXCLUDE (change_id, op, changed_at), change_id AS last_change_id
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM cdc_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
