-- The company aggregate before its numbers are fitted to their types. The mean is rounded in whole numbers.
SELECT *, replace(abs(total)::VARCHAR, '.', '')::HUGEINT AS trillionths,
       sign(total) * ((trillionths + known * 5000000000) // (known * 10000000000)) * 0.01 AS mean
FROM (
    SELECT f.cnpj, f.segmento, f.grupo_produtos, f.is_distribuicao, count(f.tag)::INT AS qtd_tanques,
           any_value(f.nome_empresarial ORDER BY f.data DESC, f.cod_instalacao, f.tag) AS nome_empresarial,
           any_value(f.uf ORDER BY f.data DESC, f.cod_instalacao, f.tag) AS uf,
           any_value(f.municipio ORDER BY f.data DESC, f.cod_instalacao, f.tag) AS municipio,
           coalesce(sum({exact t.tancagem_m3}), 0) AS total, nullif(count(t.tancagem_m3), 0) AS known,
           max(f.data) AS data_referencia
    FROM tank_fact f
    JOIN extract_tanks t ON (t.cnpj, t.cod_instalacao, t.tag) IS NOT DISTINCT FROM (f.cnpj, f.cod_instalacao, f.tag)
    GROUP BY ALL
)
