SELECT model AS node, 'model' AS kind, 'built' AS status, row_count FROM build_warehouse
UNION ALL
SELECT test_name, 'test', if(passed, 'passed', 'failed'), failures FROM run_warehouse_tests
