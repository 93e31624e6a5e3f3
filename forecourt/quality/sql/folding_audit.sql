SELECT source_table, column_name, unicode(letter) AS code_point, count(*) AS row_count,
       count(DISTINCT spelling) AS spellings, min(spelling) AS example,
       ({fold 'A' || letter || 'A'})[2:-2] AS replacement, strlen(replacement) > length(replacement) AS unfolded
FROM (
    UNPIVOT (
        SELECT 'station_registry' AS source_table, municipio FROM station_registry
        UNION ALL BY NAME
        SELECT 'distributor_registry' AS source_table, municipio, nome_reduzido, situacao FROM distributor_registry
        UNION ALL BY NAME
        SELECT 'tank_snapshots' AS source_table, municipio, segmento, detalhe_instalacao, tipo_unidade, grupo_produtos
        FROM tank_snapshots
        UNION ALL BY NAME
        SELECT 'station_products' AS source_table, municipio, vinculacao_distribuidor, produto FROM station_products
    ) ON COLUMNS(* EXCLUDE source_table) INTO NAME column_name VALUE spelling
), unnest(list_distinct(regexp_extract_all(spelling, '[^\x00-\x7F]'))) AS letters(letter)
GROUP BY source_table, column_name, letter
