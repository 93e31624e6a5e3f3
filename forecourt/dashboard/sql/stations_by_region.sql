SELECT regiao, sum(m.postos_vinculados)::BIGINT AS postos_vinculados,
       sum(m.postos_vinculados) / sum(sum(m.postos_vinculados)) OVER () AS share
FROM infra_market m
WHERE regiao IS NOT NULL
GROUP BY regiao
