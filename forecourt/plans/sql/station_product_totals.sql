SELECT codigo_isimp, produto, produto_norm, coalesce(sum({exact tancagem_m3}), 0) AS capacity,
       coalesce(sum({exact qtde_bico}), 0) AS nozzles
FROM extract_station_products
WHERE codigo_isimp IN (SELECT codigo_isimp FROM dim_stations)
GROUP BY ALL
