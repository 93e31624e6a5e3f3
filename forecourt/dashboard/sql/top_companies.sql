SELECT row_number() OVER (ORDER BY capacity DESC, empresa)::INT AS place, empresa, capacity::DOUBLE AS capacidade_m3,
       qtd_tanques, uf,
       (sign(capacity) * ((cents + 4999 + cents // 10000 % 2) // 10000) * 0.1) || ' mil m³' AS cap_label
FROM (
    SELECT nome_empresarial AS empresa, sum(tancagem_total_m3) AS capacity, abs(capacity * 100)::HUGEINT AS cents,
           sum(qtd_tanques)::BIGINT AS qtd_tanques, max(uf) AS uf
    FROM tank_agg
    WHERE is_distribuicao
    GROUP BY nome_empresarial
)
QUALIFY place <= 20
