-- The row-by-row join whose fan-out the job reproduces by multiplying.
SELECT branch.nome_reduzido AS distribuidora, branch.regiao,
       count(DISTINCT station.codigo_isimp) AS postos_vinculados,
       coalesce(sum(owned.tancagem_total_m3), 0)::DOUBLE AS capacidade_m3
FROM (FROM dim_distributors WHERE is_ativa) branch
JOIN dim_stations station ON station.vinculacao_distribuidor_norm = branch.nome_reduzido_norm
LEFT JOIN (FROM tank_agg WHERE is_distribuicao) owned ON owned.cnpj = branch.cnpj
GROUP BY ALL
HAVING postos_vinculados > 10
