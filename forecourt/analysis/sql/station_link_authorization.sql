SELECT s.cnpj, brand, data_vinculacao, count(DISTINCT d.cnpj) AS branches,
       count(*) FILTER (p.is_ativa AND valid_from <= data_vinculacao AND coalesce(valid_to > data_vinculacao, true))
           AS active_branches,
       active_branches > 0 AS authorized
FROM (SELECT *, {fold bandeira} AS brand FROM extract_stations WHERE data_vinculacao IS NOT NULL) s
JOIN dim_distributors d ON d.nome_reduzido_norm = brand
LEFT JOIN distributor_status_periods p ON p.cnpj = d.cnpj
GROUP BY s.cnpj, brand, data_vinculacao
