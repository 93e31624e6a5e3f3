SELECT codigo_isimp, uf, coalesce(razao_social, 'Não informado') AS razao_social,
       coalesce(bandeira, 'Bandeira Branca') AS bandeira, municipio, latitude::DOUBLE AS latitude,
       longitude::DOUBLE AS longitude, coalesce(status_pmqc, 'Não informado') AS status_pmqc,
       coalesce(vinculacao_distribuidor, 'Não informado') AS distribuidor
FROM dim_stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
