SELECT areas.*, 1000 * capacity_m3 / nullif(populacao_estimada, 0) AS m3_per_1000
FROM (
    SELECT CASE grouping(regiao, uf, municipio_norm)
               WHEN 0 THEN 'town' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country' END AS grain,
           regiao, uf, municipio_norm, count(*) AS tanks, count(DISTINCT cnpj) AS companies,
           coalesce(sum(tancagem_m3), 0)::DOUBLE AS capacity_m3,
           coalesce(sum(tancagem_m3) FILTER (is_distribuicao), 0)::DOUBLE AS distribution_m3
    FROM tank_fact LEFT JOIN state_list USING (uf)
    GROUP BY ROLLUP (regiao, uf, municipio_norm)
    HAVING count(*) > 0
) AS areas
LEFT JOIN extract_population p ON p.uf = areas.uf AND grain = 'state'
