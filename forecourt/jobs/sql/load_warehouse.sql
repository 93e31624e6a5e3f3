SELECT entity AS table_name, row_count AS offered, count(a.table_name) AS loaded, offered - loaded AS rejected
FROM (SELECT * FROM run_transform UNION ALL SELECT 'dim_populacao_uf', count(*) FROM extract_population)
LEFT JOIN accepted_rows a ON a.table_name = entity
GROUP BY entity, row_count
