SELECT fields[1] AS crm_id, fields[2] AS tier, fields[3] AS valid_from
FROM csv_verdicts
WHERE source_table = 'raw_tier_history' AND reject_reason IS NULL
