SELECT * FROM extract_station_products QUALIFY linha = min(linha) OVER (PARTITION BY codigo_isimp)
