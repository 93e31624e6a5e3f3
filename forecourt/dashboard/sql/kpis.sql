-- Labels are rounded in whole numbers: an exact half goes up only from an odd digit.
SELECT total_postos, dist_ativas, capacity::DOUBLE AS capacidade_m3, postos_com_coord,
       replace(format('{:,}', total_postos), ',', '.') AS postos_label,
       (sign(capacity) * ((cents + 4999999 + cents // 10000000 % 2) // 10000000) * 0.1) || ' M m³' AS capacidade_label,
       replace(format('{:,}', postos_com_coord), ',', '.') || ' ('
           || (200 * postos_com_coord + whole - 1 + 100 * postos_com_coord // whole % 2) // (2 * whole)
           || '%)' AS coord_label
FROM (
    SELECT count(*) AS total_postos, nullif(count(*), 0) AS whole, count(latitude) AS postos_com_coord
    FROM dim_stations
), (
    SELECT count(*) AS dist_ativas FROM dim_distributors WHERE is_ativa
), (
    SELECT coalesce(sum(tancagem_total_m3), 0) AS capacity, abs(capacity * 100)::HUGEINT AS cents
    FROM tank_agg WHERE is_distribuicao
)
