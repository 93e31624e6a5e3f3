-- The length of every text in the star schema and its limit, with a key that is unique within its table.
SELECT table_name, row_key, column_name, length(content)::INT AS used,
       CASE WHEN column_name = 'uf' THEN 2
            WHEN column_name = 'cep' THEN 8
            WHEN column_name = 'cnpj' THEN 14
            WHEN column_name IN ('codigo_isimp', 'codigo_agente', 'cod_instalacao', 'regiao') THEN 20
            WHEN column_name IN ('status_pmqc', 'tipo_unidade') THEN 50
            WHEN column_name IN ('nome_estado', 'situacao', 'numero_autorizacao', 'detalhe_instalacao') THEN 60
            WHEN column_name IN ('tag', 'segmento', 'grupo_produtos', 'tipo_autorizacao') THEN 100
            WHEN column_name IN ('razao_social', 'endereco', 'nome_empresarial') THEN 400
            ELSE 200 END AS allowed
FROM (
    SELECT 'dim_populacao_uf' AS table_name, [uf] AS row_key, uf, nome_estado, regiao FROM extract_population
    UNION ALL BY NAME
    SELECT 'dim_distribuidores' AS table_name, [cnpj] AS row_key,
           * EXCLUDE (is_ativa, inicio_situacao, data_publicacao) FROM dim_distributors
    UNION ALL BY NAME
    SELECT 'dim_postos' AS table_name, [cnpj] AS row_key,
           * EXCLUDE (latitude, longitude, data_publicacao, data_vinculacao) FROM dim_stations
    UNION ALL BY NAME
    SELECT 'fct_tancagem_tanques' AS table_name, [cnpj, cod_instalacao, tag] AS row_key,
           * EXCLUDE (data, tancagem_m3, is_distribuicao) FROM tank_fact
    UNION ALL BY NAME
    SELECT 'fct_tancagem_agregada' AS table_name, [cnpj, segmento, grupo_produtos] AS row_key,
           cnpj, segmento, grupo_produtos, nome_empresarial, uf, municipio FROM tank_agg
    UNION ALL BY NAME
    SELECT 'fct_simp_postos' AS table_name, [codigo_isimp, produto] AS row_key,
           codigo_isimp, produto, produto_norm FROM station_product_fact
) UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
