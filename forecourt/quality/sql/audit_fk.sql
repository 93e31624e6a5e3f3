SELECT child_table, child_column, enforced, count(value) AS checked_rows,
       count(value) FILTER (NOT known) AS orphan_rows, count(DISTINCT value) FILTER (NOT known) AS orphan_keys
FROM (VALUES
    (1, 'dim_distribuidores', 'uf', true), (2, 'dim_postos', 'uf', true), (3, 'fct_tancagem_tanques', 'uf', true),
    (4, 'fct_simp_postos', 'codigo_isimp', true), (5, 'fct_tancagem_tanques', 'cnpj', false),
    (6, 'fct_tancagem_agregada', 'cnpj', false), (7, 'dim_postos', 'vinculacao_distribuidor_norm', false)
) AS links (link, child_table, child_column, enforced)
LEFT JOIN (
    SELECT 1, uf, (uf IN (SELECT uf FROM extract_population)) IS TRUE FROM dim_distributors
    UNION ALL SELECT 2, uf, (uf IN (SELECT uf FROM extract_population)) IS TRUE FROM dim_stations
    UNION ALL SELECT 3, uf, (uf IN (SELECT uf FROM extract_population)) IS TRUE FROM tank_fact
    UNION ALL SELECT 4, codigo_isimp, (codigo_isimp IN (SELECT codigo_isimp FROM dim_stations)) IS TRUE
              FROM station_product_fact
    UNION ALL SELECT 5, cnpj, (cnpj IN (SELECT cnpj FROM dim_distributors)) IS TRUE FROM tank_fact
    UNION ALL SELECT 6, cnpj, (cnpj IN (SELECT cnpj FROM dim_distributors)) IS TRUE FROM tank_agg
    UNION ALL SELECT 7, vinculacao_distribuidor_norm,
                     (vinculacao_distribuidor_norm IN (SELECT nome_reduzido_norm FROM dim_distributors)) IS TRUE
              FROM dim_stations
) AS uses (link, value, known) USING (link)
GROUP BY ALL
