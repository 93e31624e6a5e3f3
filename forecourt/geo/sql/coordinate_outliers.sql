WITH measured AS (
    SELECT cnpj, min({km stated}) FILTER (NOT swapped) AS km,
           min({km stated}) FILTER (swapped AND abs(stated.lat) <= 90) AS swapped_km
    FROM (
        SELECT cnpj, uf, municipio_norm, unnest([false, true]) AS swapped,
               unnest([latitude, longitude]) AS lat, unnest([longitude, latitude]) AS lon
        FROM located_stations
    ) stated
    JOIN town_centres here USING (uf, municipio_norm)
    WHERE donors >= 3
    GROUP BY cnpj
)
SELECT cnpj,
       CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'range'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN km > 100 AND swapped_km <= 100 THEN 'swapped'
            WHEN km > 100 THEN 'far' END AS reason,
       latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, km AS distance_km
FROM dim_stations LEFT JOIN measured USING (cnpj)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND reason IS NOT NULL
