SELECT uf AS area, count(*) AS total_postos, count(latitude + longitude) AS com_coordenadas,
       100 * com_coordenadas / total_postos AS coverage_pct,
       coalesce(avg(latitude) FILTER (longitude IS NOT NULL), -15) AS centro_lat,
       coalesce(avg(longitude) FILTER (latitude IS NOT NULL), -51) AS centro_lon
FROM dim_stations
WHERE uf IN (SELECT uf FROM density_per_capita)
GROUP BY uf
UNION ALL
SELECT 'Brasil', count(*), count(latitude + longitude), 100 * count(latitude + longitude) / nullif(count(*), 0),
       -14.5, -51
FROM dim_stations
