SELECT cnpj, segmento, grupo_produtos, nome_empresarial, uf, municipio, is_distribuicao, qtd_tanques,
       try_cast(round(total, 2) AS DECIMAL(16, 2)) AS tancagem_total_m3,
       try_cast(mean AS DECIMAL(14, 2)) AS tancagem_media_m3, data_referencia
FROM company_capacity
