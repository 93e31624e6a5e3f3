SELECT cnpj[:8] AS cnpj_root, count(DISTINCT cnpj) AS branches, count(DISTINCT uf) AS states,
       count(*) FILTER (kind = 1) AS stations, count(*) FILTER (kind = 2) AS distributors,
       count(*) FILTER (kind = 3) AS tanks, coalesce(sum(m3), 0)::DOUBLE AS capacity_m3,
       count(DISTINCT kind) > 1 AS integrated
FROM (
    SELECT 1, cnpj, uf, NULL FROM extract_stations
    UNION ALL SELECT 2, cnpj, uf, NULL FROM dim_distributors
    UNION ALL SELECT 3, cnpj, uf, tancagem_m3 FROM tank_fact
) AS holdings (kind, cnpj, uf, m3)
GROUP BY ALL
