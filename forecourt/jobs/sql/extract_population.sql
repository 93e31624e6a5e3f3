SELECT uf, nome_estado, regiao, try_cast({trim p.populacao_estimada} AS BIGINT) AS populacao_estimada
FROM population_sheet p
JOIN state_list ON name = {fold nome_estado}
WHERE regexp_full_match({trim p.populacao_estimada}, '[0-9]+')
  AND try_cast({trim p.populacao_estimada} AS BIGINT) IS NOT NULL
QUALIFY linha = min(linha) OVER (PARTITION BY uf)
