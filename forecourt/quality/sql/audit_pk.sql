SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, count(*) AS row_count,
       list_count(parts) < len(parts) AS has_null
FROM (
    SELECT 'dim_populacao_uf', [uf] FROM extract_population
    UNION ALL SELECT 'dim_distribuidores', [cnpj] FROM dim_distributors
    UNION ALL SELECT 'dim_postos', [codigo_isimp] FROM dim_stations
    UNION ALL SELECT 'fct_tancagem_tanques', [cnpj, cod_instalacao, tag] FROM tank_fact
    UNION ALL SELECT 'fct_tancagem_agregada', [cnpj, segmento, grupo_produtos] FROM tank_agg
    UNION ALL SELECT 'fct_simp_postos', [codigo_isimp, produto] FROM station_product_fact
) AS primary_keys (table_name, parts)
GROUP BY table_name, parts
HAVING row_count > 1 OR has_null
