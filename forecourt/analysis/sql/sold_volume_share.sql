WITH supplied AS (
    SELECT regiao, produto_norm, sales_month, volume_m3, vinculacao_distribuidor_norm AS brand,
           (SELECT bool_or(is_ativa) FROM dim_distributors WHERE nome_reduzido_norm = brand) AS active,
           CASE WHEN brand = 'BANDEIRA BRANCA' THEN 'unbranded'
                WHEN brand IS NULL OR brand IN ('', 'NAO INFORMADO') THEN 'unreported'
                WHEN brand IN (SELECT nome_reduzido_norm FROM dim_distributors) THEN 'distributor'
                ELSE 'unmatched' END AS supplier_kind
    FROM station_sales_fact
), volumes AS (
    SELECT regiao, produto_norm, sales_month, supplier_kind,
           CASE WHEN supplier_kind = 'distributor' THEN brand END AS distribuidora,
           CASE WHEN supplier_kind = 'distributor' THEN active END AS is_ativa,
           count(*) AS stations, sum(volume_m3)::DOUBLE AS volume_m3
    FROM supplied GROUP BY ALL
), seasons AS (
    SELECT regiao, produto_norm, month(sales_month) AS month_of_year,
           avg(mean) / nullif(avg(avg(mean)) OVER (PARTITION BY regiao, produto_norm), 0) AS seasonal_index
    FROM (SELECT regiao, produto_norm, sales_month, avg(volume_m3) AS mean FROM supplied GROUP BY ALL)
    GROUP BY 1, 2, 3
)
SELECT v.*,
       volume_m3 / nullif(sum(volume_m3) OVER (PARTITION BY v.regiao, v.produto_norm, sales_month), 0) AS market_share,
       seasonal_index
FROM volumes v
JOIN seasons s ON v.regiao IS NOT DISTINCT FROM s.regiao AND v.produto_norm = s.produto_norm
    AND month(sales_month) = month_of_year
