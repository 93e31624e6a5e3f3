SELECT uf, municipio_norm, first(spelling ORDER BY uses DESC, spelling) AS municipio,
       count(DISTINCT spelling) AS spellings, count(DISTINCT source)::INT AS sources, count(*) AS row_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY uf, spelling) AS uses
    FROM (
        SELECT 1, uf, municipio_norm, municipio FROM extract_stations
        UNION ALL SELECT 2, uf, municipio_norm, municipio FROM extract_distributors
        UNION ALL SELECT 3, uf, municipio_norm, municipio FROM extract_tanks
        UNION ALL SELECT 4, uf, municipio_norm, municipio FROM extract_station_products
    ) AS mentions (source, uf, municipio_norm, spelling)
)
WHERE uf IS NOT NULL AND municipio_norm IS NOT NULL
GROUP BY ALL
