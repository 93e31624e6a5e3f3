-- One row per row that the load accepts, with the figure that counts towards its table's control total.
WITH too_long AS (SELECT DISTINCT table_name, row_key FROM warehouse_texts WHERE used > allowed),
known_states AS (
    SELECT * FROM extract_population ANTI JOIN too_long ON table_name = 'dim_populacao_uf' AND row_key = [uf]
),
known_stations AS (
    SELECT *
    FROM (SELECT * FROM dim_stations QUALIFY count(codigo_isimp) OVER (PARTITION BY codigo_isimp) = 1)
    ANTI JOIN too_long ON table_name = 'dim_postos' AND row_key = [cnpj]
    WHERE uf IS NULL OR uf IN (SELECT uf FROM known_states)
)
SELECT 'dim_populacao_uf' AS table_name, populacao_estimada::DECIMAL(38, 2) AS figure FROM known_states
UNION ALL
SELECT 'dim_distribuidores', NULL
FROM dim_distributors ANTI JOIN too_long ON table_name = 'dim_distribuidores' AND row_key = [cnpj]
WHERE uf IS NULL OR uf IN (SELECT uf FROM known_states)
UNION ALL
SELECT 'dim_postos', NULL FROM known_stations
UNION ALL
SELECT 'fct_tancagem_tanques', tancagem_m3
FROM tank_fact ANTI JOIN too_long ON table_name = 'fct_tancagem_tanques' AND row_key = [cnpj, cod_instalacao, tag]
WHERE cod_instalacao IS NOT NULL AND tag IS NOT NULL AND (uf IS NULL OR uf IN (SELECT uf FROM known_states))
UNION ALL
SELECT 'fct_tancagem_agregada', tancagem_total_m3
FROM tank_agg ANTI JOIN too_long ON table_name = 'fct_tancagem_agregada' AND row_key = [cnpj, segmento, grupo_produtos]
WHERE segmento IS NOT NULL
UNION ALL
SELECT 'fct_simp_postos', tancagem_m3
FROM station_product_fact ANTI JOIN too_long ON table_name = 'fct_simp_postos' AND row_key = [codigo_isimp, produto]
WHERE produto IS NOT NULL AND codigo_isimp IN (SELECT codigo_isimp FROM known_stations)
