SELECT codigo_isimp, produto_norm, sales_month, cnpj, uf, regiao, vinculacao_distribuidor_norm, volume_m3,
       data_declaracao, count(*) OVER declared AS versions
FROM (
    SELECT DISTINCT {trim s.codigo_isimp} AS codigo_isimp, {fold s.produto} AS produto_norm,
           date_trunc('month', {iso s.data_ref})::DATE AS sales_month, {day s.data_declaracao} AS data_declaracao,
           try_cast({exact {number s.volume_m3}} AS DECIMAL(14, 3)) AS volume_m3
    FROM raw_sales s
)
JOIN (SELECT * FROM dim_stations QUALIFY row_number() OVER (PARTITION BY codigo_isimp ORDER BY cnpj) = 1)
    USING (codigo_isimp)
LEFT JOIN state_list USING (uf)
WHERE sales_month IS NOT NULL AND produto_norm <> '' AND volume_m3 >= 0
WINDOW declared AS (PARTITION BY codigo_isimp, produto_norm, sales_month)
QUALIFY row_number() OVER (declared ORDER BY data_declaracao DESC, volume_m3) = 1
