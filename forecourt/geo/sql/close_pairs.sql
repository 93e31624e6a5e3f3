-- Every ordered pair of located stations within a kilometre; 0.01 degrees of latitude is more than that.
SELECT here.cnpj, there.cnpj AS other, {km there} AS km
FROM located_stations here
JOIN located_stations there ON there.lat BETWEEN here.lat - 0.01 AND here.lat + 0.01
WHERE km <= 1 AND here.cnpj <> there.cnpj
