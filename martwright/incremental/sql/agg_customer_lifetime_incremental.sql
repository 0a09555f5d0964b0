-- with raw_orders from cdc_apply_orders
SELECT * FROM agg_customer_lifetime
