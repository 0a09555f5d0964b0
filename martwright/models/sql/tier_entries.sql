SELECT crm_id, max(tier) AS tier, valid_from
FROM stg_tier_history
WHERE valid_from IS NOT NULL
GROUP BY crm_id, valid_from
