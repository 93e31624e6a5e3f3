SELECT table_name, unnest(names) AS column_name, total_rows, total_rows - unnest(filled) AS null_rows
FROM (
    SELECT 'dim_populacao_uf', count(*), ['uf', 'nome_estado', 'regiao', 'populacao_estimada'],
           [count(uf), count(nome_estado), count(regiao), count(populacao_estimada)]
    FROM extract_population
    UNION ALL
    SELECT 'dim_distribuidores', count(*), ['cnpj', 'is_ativa'], [count(cnpj), count(is_ativa)] FROM dim_distributors
    UNION ALL
    SELECT 'dim_postos', count(*), ['codigo_isimp'], [count(codigo_isimp)] FROM dim_stations
    UNION ALL
    SELECT 'fct_tancagem_tanques', count(*),
           ['cnpj', 'cod_instalacao', 'tag', 'data', 'grupo_produtos', 'is_distribuicao'],
           [count(cnpj), count(cod_instalacao), count(tag), count(data), count(grupo_produtos), count(is_distribuicao)]
    FROM tank_fact
    UNION ALL
    SELECT 'fct_tancagem_agregada', count(*), ['cnpj', 'segmento', 'grupo_produtos', 'is_distribuicao', 'qtd_tanques'],
           [count(cnpj), count(segmento), count(grupo_produtos), count(is_distribuicao), count(qtd_tanques)]
    FROM tank_agg
    UNION ALL
    SELECT 'fct_simp_postos', count(*), ['codigo_isimp', 'produto'], [count(codigo_isimp), count(produto)]
    FROM station_product_fact
) AS counted (table_name, total_rows, names, filled)
