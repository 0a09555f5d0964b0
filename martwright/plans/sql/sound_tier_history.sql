SELECT crm_id, max(tier) AS tier, valid_from
FROM stg_tier_history t
WHERE t.tier IS NULL OR t.tier IN ('Bronze', 'Silver', 'Gold')
GROUP BY crm_id, valid_from
