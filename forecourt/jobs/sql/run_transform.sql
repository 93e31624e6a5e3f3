SELECT 'dim_postos' AS entity, count(*) AS row_count FROM dim_stations
UNION ALL SELECT 'dim_distribuidores', count(*) FROM dim_distributors
UNION ALL SELECT 'fct_tancagem_tanques', count(*) FROM tank_fact
UNION ALL SELECT 'fct_tancagem_agregada', count(*) FROM tank_agg
UNION ALL SELECT 'fct_simp_postos', count(*) FROM station_product_fact
