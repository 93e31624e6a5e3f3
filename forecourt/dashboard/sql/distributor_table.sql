SELECT distribuidora AS "Distribuidora", regiao AS "Região", postos_vinculados AS "Postos",
       capacidade_m3 AS "Capacidade (m³)"
FROM infra_market_corrected
