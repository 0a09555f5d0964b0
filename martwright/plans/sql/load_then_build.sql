-- with raw_customers from loaded_customers
-- with raw_tier_history from all_loaded_tier_history
-- with raw_orders from loaded_orders
-- with raw_web_events from all_loaded_web_events
SELECT model AS table_name, layer, row_count, net_total FROM build_warehouse
UNION ALL SELECT source_table, 'raw', loaded_rows, NULL FROM load_raw_csv
