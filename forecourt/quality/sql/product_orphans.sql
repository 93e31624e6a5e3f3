SELECT codigo_isimp, count(*) AS sheet_rows, count(DISTINCT produto_norm) AS products, min(linha) AS first_linha,
       first(cnpj ORDER BY linha) AS cnpj, first(uf ORDER BY linha) AS uf
FROM extract_station_products
ANTI JOIN extract_stations USING (codigo_isimp)
GROUP BY codigo_isimp
