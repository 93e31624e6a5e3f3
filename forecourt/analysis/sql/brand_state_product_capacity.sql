SELECT vinculacao_distribuidor_norm, uf, produto_norm, count(DISTINCT codigo_isimp) AS postos,
       coalesce(sum(f.tancagem_m3), 0)::DOUBLE AS tancagem_m3, coalesce(sum(f.qtde_bico), 0)::BIGINT AS qtde_bico,
       coalesce(sum(f.tancagem_m3), 0)::DOUBLE
           / nullif(sum(sum(f.tancagem_m3)) OVER (PARTITION BY uf, produto_norm), 0) AS state_share
FROM station_product_fact f
JOIN (FROM dim_stations QUALIFY cnpj = min(cnpj) OVER (PARTITION BY codigo_isimp)) USING (codigo_isimp)
GROUP BY vinculacao_distribuidor_norm, uf, produto_norm
