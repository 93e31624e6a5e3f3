SELECT metric, coalesce(amount, 0)::DOUBLE AS amount, 100 * amount::DOUBLE / nullif(whole, 0) AS pct
FROM (
    SELECT 'stations', count(*), NULL FROM dim_stations
    UNION ALL SELECT 'no_latitude', count(*) - count(latitude), count(*) FROM dim_stations
    UNION ALL SELECT 'no_supplier', count(*) - count(vinculacao_distribuidor), count(*) FROM dim_stations
    UNION ALL SELECT 'distributors', count(*), NULL FROM dim_distributors
    UNION ALL SELECT 'active', count(*) FILTER (is_ativa), count(*) FROM dim_distributors
    UNION ALL SELECT 'autorizada', count(*) FILTER (situacao = 'AUTORIZADA'), count(*) FROM extract_distributors
    UNION ALL SELECT 'tanks', count(*), NULL FROM tank_fact
    UNION ALL SELECT 'distribution_tanks', count(*) FILTER (is_distribuicao), count(*) FROM tank_fact
    UNION ALL SELECT 'capacity_m3', sum(tancagem_total_m3), NULL FROM tank_agg
    UNION ALL SELECT 'sheet_with_latitude', count(latitude), count(*) FROM extract_station_products
    UNION ALL SELECT 'sheet_orphans', (SELECT coalesce(sum(sheet_rows), 0)::BIGINT FROM product_orphans), count(*)
              FROM extract_station_products
    UNION ALL SELECT 'fact_stations', count(DISTINCT codigo_isimp), NULL FROM station_product_fact
    UNION ALL SELECT 'fact_products', count(DISTINCT produto_norm), NULL FROM station_product_fact
    UNION ALL SELECT 'states', count(*), NULL FROM extract_population
    UNION ALL SELECT 'population', sum(populacao_estimada::DECIMAL(38, 2)), NULL FROM extract_population
) AS measured (metric, amount, whole)
