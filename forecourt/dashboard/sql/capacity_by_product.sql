SELECT grupo_produtos AS produto, sum(tancagem_total_m3)::DOUBLE AS capacidade_m3,
       capacidade_m3 / nullif(sum(sum(tancagem_total_m3)) OVER (), 0) AS share,
       row_number() OVER (ORDER BY sum(tancagem_total_m3) DESC, grupo_produtos)::INT AS place
FROM tank_agg
WHERE grupo_produtos <> 'NAO INFORMADO'
GROUP BY grupo_produtos
