SELECT row_number() OVER (ORDER BY count(*) DESC, s.bandeira)::INT AS place,
       coalesce(s.bandeira, 'Não informado') AS bandeira, count(*) AS total_postos
FROM extract_stations s
GROUP BY s.bandeira
QUALIFY place <= 12
