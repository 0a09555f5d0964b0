SELECT crm_id, valid_from, count(*) AS row_count,
       count(DISTINCT tier) + bool_or(tier IS NULL)::BIGINT AS tier_count,
       tier_count > 1 AS is_conflict
FROM stg_tier_history
GROUP BY crm_id, valid_from
HAVING count(*) > 1
