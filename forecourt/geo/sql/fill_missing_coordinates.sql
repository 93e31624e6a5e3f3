WITH areas AS (
    SELECT grouping(municipio_norm, district) AS coarseness, uf, municipio_norm, district, count(*) AS donors,
           median(lat::DOUBLE) AS lat, median(lon::DOUBLE) AS lon
    FROM located_stations
    GROUP BY uf, ROLLUP (municipio_norm, district)
)
SELECT s.cnpj, a.lat AS latitude, a.lon AS longitude,
       CASE coarseness WHEN 0 THEN 'district' WHEN 1 THEN 'town' WHEN 3 THEN 'state' ELSE 'none' END AS basis,
       coalesce(a.donors, 0) AS donors
FROM (SELECT *, {fold bairro} AS district FROM dim_stations ANTI JOIN located_stations USING (cnpj)) s
LEFT JOIN areas a
  ON a.uf = s.uf
 AND (coarseness = 3 OR a.municipio_norm = s.municipio_norm AND (coarseness = 1 OR a.district = s.district))
QUALIFY row_number() OVER (PARTITION BY s.cnpj ORDER BY coarseness) = 1
