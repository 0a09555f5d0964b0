WITH states AS (
    SELECT crm_id, change_id, changed_at,
           if(op = 'delete', NULL, {'email': clean_email(email), 'region': region,
                                    'acquisition_channel': acquisition_channel}) AS state
    FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT DISTINCT * FROM cdc_customers)
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY crm_id ORDER BY change_id NULLS FIRST)
)
SELECT crm_id, count(state) OVER history AS version_no, state.*, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, lead(change_id) OVER history IS NULL AS is_current
FROM turns
WINDOW history AS (PARTITION BY crm_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
