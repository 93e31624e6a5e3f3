WITH competitors AS (
    SELECT uf, municipio_norm, brand, count(*) AS held,
           held / sum(held) OVER (PARTITION BY uf, municipio_norm) AS share
    FROM (SELECT *, nullif(nullif({fold bandeira}, 'BANDEIRA BRANCA'), 'NAO INFORMADO') AS brand FROM extract_stations)
    WHERE uf IS NOT NULL AND municipio_norm IS NOT NULL
    GROUP BY uf, municipio_norm, brand, CASE WHEN brand IS NULL THEN cnpj END
)
SELECT uf, municipio_norm, sum(held)::BIGINT AS stations, count(*) - count(brand) AS unbranded, count(brand) AS brands,
       any_value(brand ORDER BY held DESC, brand) AS leader, max(share) FILTER (brand IS NOT NULL) AS leader_share,
       10000 * sum(share * share) AS hhi
FROM competitors
GROUP BY ALL
