SELECT codigo_isimp, produto, produto_norm, try_cast(round(capacity, 2) AS DECIMAL(12, 2)) AS tancagem_m3,
       try_cast(round(nozzles) AS DECIMAL(8, 0)) AS qtde_bico
FROM station_product_totals
