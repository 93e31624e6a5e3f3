SELECT row_number() OVER (ORDER BY count(DISTINCT codigo_isimp) DESC, produto)::INT AS place, produto,
       count(DISTINCT codigo_isimp) AS postos, sum(tancagem_m3)::DOUBLE AS tancagem_total_m3,
       sum(qtde_bico)::BIGINT AS total_bicos
FROM station_product_fact
WHERE produto IS NOT NULL
GROUP BY produto
QUALIFY place <= 16
