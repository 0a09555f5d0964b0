SELECT crm_id FROM cdc_customers GROUP BY crm_id HAVING arg_max(op, change_id) = 'delete'
