SELECT 'postos' AS entity, count(*) AS row_count FROM extract_stations
UNION ALL SELECT 'distribuidores', count(*) FROM extract_distributors
UNION ALL SELECT 'tancagem', count(*) FROM extract_tanks
UNION ALL SELECT 'simp_postos', count(*) FROM extract_station_products
UNION ALL SELECT 'populacao_uf', count(*) FROM extract_population
