-- with raw_orders from cdc_apply_orders
-- with raw_customers from cdc_apply_customers
-- with raw_tier_history from changed_tier_history
SELECT model, row_count, net_total FROM build_warehouse
