SELECT vinculacao_distribuidor, row_number() OVER (ORDER BY vinculacao_distribuidor) AS place
FROM dim_stations
WHERE vinculacao_distribuidor <> 'Não informado'
GROUP BY vinculacao_distribuidor
