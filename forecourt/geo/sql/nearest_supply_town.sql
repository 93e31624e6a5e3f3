SELECT here.cnpj, town.uf AS supply_uf, town.municipio_norm AS supply_town,
       CASE WHEN town.uf IS NOT NULL THEN {km town} END AS distance_km, supply_m3
FROM located_stations here
LEFT JOIN (
    SELECT uf, municipio_norm, lat, lon, coalesce(sum(tancagem_m3), 0)::DOUBLE AS supply_m3
    FROM town_centres JOIN tank_fact USING (uf, municipio_norm)
    WHERE is_distribuicao
    GROUP BY ALL
) town ON true
QUALIFY row_number() OVER (PARTITION BY here.cnpj ORDER BY round(distance_km, 9), supply_uf, supply_town) = 1
