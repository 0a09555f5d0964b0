SELECT crm_id, tier, valid_from, change_id AS last_change_id
FROM (
    SELECT * FROM tier_entries
    UNION ALL BY NAME
    SELECT * REPLACE (strip(crm_id) AS crm_id, read_date(valid_from) AS valid_from)
    FROM cdc_tier_history
)
WHERE valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crm_id, valid_from ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
