SELECT 'extract' AS layer, * FROM run_extract
UNION ALL SELECT 'transform', * FROM run_transform
UNION ALL SELECT 'load', table_name, loaded FROM load_warehouse
