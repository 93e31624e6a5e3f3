SELECT cnpj, count(other) AS neighbours, count(*) FILTER (rival) AS rivals,
       first(other ORDER BY km, other) FILTER (rival) AS nearest_rival, min(km) FILTER (rival) AS nearest_km
FROM located_stations
LEFT JOIN (SELECT *, cnpj[:8] <> other[:8] AS rival FROM close_pairs) USING (cnpj)
GROUP BY cnpj
