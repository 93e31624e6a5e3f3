SELECT m.distribuidora, m.regiao, m.postos_vinculados, coalesce(sum(t.tancagem_total_m3), 0)::DOUBLE AS capacidade_m3,
       coalesce(sum(t.tancagem_total_m3), 0)::DOUBLE / m.postos_vinculados AS m3_por_posto
FROM infra_market m
JOIN dim_distributors d ON d.is_ativa AND d.nome_reduzido = m.distribuidora AND d.regiao IS NOT DISTINCT FROM m.regiao
LEFT JOIN (FROM tank_agg WHERE is_distribuicao) t ON t.cnpj = d.cnpj
GROUP BY m.distribuidora, m.regiao, m.postos_vinculados
