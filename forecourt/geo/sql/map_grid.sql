SELECT cells_per_degree, cell_y, cell_x, count(*) AS stations, avg(lat) AS latitude, avg(lon) AS longitude,
       any_value(brand ORDER BY shown DESC, brand) AS top_brand
FROM (
    SELECT *, floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
           count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, brand) AS shown
    FROM (SELECT lat, lon, brand, unnest([1, 10, 100]) AS cells_per_degree FROM located_stations)
)
GROUP BY ALL
