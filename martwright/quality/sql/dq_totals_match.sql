SELECT model, amount::DOUBLE AS aggregate_total, sold::DOUBLE AS fact_total,
       abs(amount - sold)::DOUBLE AS difference,
       coalesce(abs(amount - sold) <= 0.01, true) AS passed
FROM (
    SELECT *, (SELECT sum(exact(net_amount)) FROM sales) AS sold
    FROM (VALUES
        ('agg_revenue_daily', (SELECT sum(exact(net_revenue)) FROM agg_revenue_daily)),
        ('agg_customer_lifetime',
         (SELECT sum(exact(lifetime_net_revenue)) FROM agg_customer_lifetime))
    ) AS totals(model, amount)
)
