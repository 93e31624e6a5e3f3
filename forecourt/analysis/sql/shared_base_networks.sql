WITH RECURSIVE tenancies AS (SELECT DISTINCT cnpj, cod_instalacao FROM tank_fact),
pairs AS (
    SELECT DISTINCT a.cnpj, b.cnpj AS other
    FROM tenancies a JOIN tenancies b ON a.cod_instalacao = b.cod_instalacao AND a.cnpj <> b.cnpj
),
reached AS (
    SELECT cnpj, cnpj AS other FROM tenancies
    UNION
    SELECT r.cnpj, p.other FROM reached r JOIN pairs p ON p.cnpj = r.other
)
SELECT r.cnpj, (SELECT count(*) FROM pairs p WHERE p.cnpj = r.cnpj) AS partners, min(other) AS network_id,
       count(*) AS network_companies, coalesce(sum(m3), 0)::DOUBLE AS network_m3
FROM reached r
JOIN (SELECT cnpj AS other, sum(tancagem_m3) AS m3 FROM tank_fact GROUP BY ALL) USING (other)
GROUP BY r.cnpj
