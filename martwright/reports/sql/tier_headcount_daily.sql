SELECT date_day, tier, count(*) AS member_count,
       count(*) FILTER (tier_valid_from = date_day) AS started_count
FROM dim_date
JOIN dim_customer ON date_day BETWEEN tier_valid_from AND coalesce(tier_valid_to, DATE 'infinity')
GROUP BY date_day, tier
