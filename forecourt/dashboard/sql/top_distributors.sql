SELECT row_number() OVER (ORDER BY postos_vinculados DESC, distribuidora, regiao)::INT AS place,
       distribuidora, regiao, postos_vinculados
FROM infra_market
QUALIFY place <= 15
