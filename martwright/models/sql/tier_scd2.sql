SELECT e.crm_id, e.tier, e.valid_from, min(later.valid_from) - 1 AS valid_to,
       count(later.valid_from) = 0 AS is_current
FROM tier_entries e
LEFT JOIN tier_entries later ON later.crm_id = e.crm_id AND later.valid_from > e.valid_from
GROUP BY ALL
