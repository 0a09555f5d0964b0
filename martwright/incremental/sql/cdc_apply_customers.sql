SELECT * EXCLUDE (change_id, op, changed_at), change_id AS last_change_id
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM cdc_customers)
QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
