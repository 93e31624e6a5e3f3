SELECT cnpj, cod_instalacao, tag, (row_number() OVER versions)::INT AS version_no, min(data) AS valid_from,
       lead(min(data)) OVER versions AS valid_to, segmento, grupo_produtos, tancagem_m3, count(*) AS months_seen
FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj, cod_instalacao, tag ORDER BY data)
              - row_number() OVER (PARTITION BY cnpj, cod_instalacao, tag, segmento, grupo_produtos, tancagem_m3
                                   ORDER BY data) AS run
    FROM tank_history
)
GROUP BY cnpj, cod_instalacao, tag, segmento, grupo_produtos, tancagem_m3, run
WINDOW versions AS (PARTITION BY cnpj, cod_instalacao, tag ORDER BY min(data))
