SELECT brand, stations, count(cnpj) AS distributors, count(*) FILTER (is_ativa) AS active_distributors,
       distributors > 0 AS matched
FROM (SELECT vinculacao_distribuidor_norm AS brand, count(*) AS stations FROM dim_stations GROUP BY ALL)
LEFT JOIN dim_distributors ON nome_reduzido_norm = brand
WHERE brand IS NOT NULL
GROUP BY brand, stations
