SELECT *, row_number() OVER (ORDER BY total_postos DESC, uf)::INT AS place_by_count,
       row_number() OVER (ORDER BY postos_por_100k DESC, uf)::INT AS place_by_density
FROM (
    SELECT uf, regiao, nome_estado, count(*) AS total_postos, populacao_estimada,
           (count(*) * 2000000::HUGEINT + populacao_estimada) // nullif(2::HUGEINT * populacao_estimada, 0) / 10
               AS postos_por_100k
    FROM extract_stations JOIN extract_population USING (uf)
    GROUP BY uf, regiao, nome_estado, populacao_estimada
)
