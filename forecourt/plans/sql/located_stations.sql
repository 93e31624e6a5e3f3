SELECT *, latitude AS lat, longitude AS lon, {fold bandeira} AS brand, {fold bairro} AS district
FROM dim_stations
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
