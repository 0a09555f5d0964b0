SELECT a.tier AS from_tier, b.tier AS to_tier,
       CASE sign(list_position(['Bronze', 'Silver', 'Gold'], b.tier)
                 - list_position(['Bronze', 'Silver', 'Gold'], a.tier))
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' ELSE 'unknown' END AS direction,
       count(*) AS move_count, count(DISTINCT a.crm_id) AS customer_count,
       avg(b.valid_from - a.valid_from) AS mean_days,
       median(b.valid_from - a.valid_from) AS median_days
FROM tier_scd2 a
JOIN tier_scd2 b ON b.crm_id = a.crm_id AND b.valid_from = a.valid_to + 1
GROUP BY a.tier, b.tier
