SELECT segmento, sum(tancagem_total_m3)::DOUBLE AS capacidade_m3, sum(qtd_tanques)::BIGINT AS qtd_tanques,
       capacidade_m3 / nullif(sum(sum(tancagem_total_m3)) OVER (), 0) AS share,
       row_number() OVER (ORDER BY sum(tancagem_total_m3) DESC, segmento)::INT AS place
FROM tank_agg
GROUP BY segmento
