SELECT node, kind, if(blocked, 'skipped', status) AS status,
       if(blocked, NULL, row_count) AS row_count
FROM (
    SELECT *, NOT regexp_matches(node, '^(stg_|tier_|dim_date)')
              AND bool_or(node LIKE 'tier%' AND status = 'failed') OVER () AS blocked
    FROM build_nodes
)
