WITH grid AS (
    SELECT region, unnest((SELECT list(date_day) FROM dim_date)) AS date_day
    FROM (SELECT DISTINCT region FROM agg_revenue_daily WHERE date_day IS NOT NULL)
), series AS (
    SELECT g.region, g.date_day, total(net_revenue) AS net_revenue
    FROM grid g
    LEFT JOIN agg_revenue_daily a ON a.date_day = g.date_day
        AND a.region IS NOT DISTINCT FROM g.region
    GROUP BY 1, 2
)
SELECT *, (sum(exact(net_revenue)) OVER (by_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
       (sum(exact(net_revenue)) OVER (by_day ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
       (sum(exact(net_revenue)) OVER in_year)::DOUBLE AS revenue_ytd
FROM series
WINDOW by_day AS (PARTITION BY region ORDER BY date_day),
       in_year AS (PARTITION BY region, year(date_day) ORDER BY date_day)
