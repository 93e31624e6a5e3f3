SELECT codigo_isimp, field_name, count(DISTINCT [v]) AS variants, count(*) AS sheet_rows,
       count(*) FILTER (v IS DISTINCT FROM topmost) AS differing_rows, bool_and(topmost IS NULL) AS first_is_null
FROM (
    SELECT *, first_value(v) OVER (PARTITION BY codigo_isimp, field_name ORDER BY linha) AS topmost
    FROM (
        SELECT codigo_isimp, linha,
               unnest(['latitude', 'longitude', 'vinculacao_distribuidor_norm', 'status_pmqc']) AS field_name,
               unnest([latitude::VARCHAR, longitude::VARCHAR, vinculacao_distribuidor_norm, status_pmqc]) AS v
        FROM extract_station_products
        WHERE codigo_isimp IS NOT NULL
    )
)
GROUP BY ALL
HAVING variants > 1
