SELECT uf, municipio_norm, count(*) AS donors, median(lat::DOUBLE) AS lat, median(lon::DOUBLE) AS lon
FROM located_stations
WHERE uf IS NOT NULL AND municipio_norm IS NOT NULL
GROUP BY ALL
