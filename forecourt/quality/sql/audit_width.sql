SELECT table_name, column_name, 'length' AS kind, count(*) AS bad_rows, max(used) AS longest
FROM warehouse_texts
WHERE used > allowed
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'precision', count(*), NULL
FROM (
    SELECT 'dim_postos', unnest(['latitude', 'longitude']),
           unnest([abs(latitude) >= 9999.9999995, abs(longitude) >= 9999.9999995])
    FROM extract_stations JOIN first_sheet_rows USING (codigo_isimp)
    UNION ALL
    SELECT 'fct_tancagem_tanques', 'tancagem_m3', abs(tancagem_m3) >= 999999999999.995 FROM extract_tanks
    UNION ALL
    SELECT 'fct_tancagem_agregada', unnest(['tancagem_total_m3', 'tancagem_media_m3']),
           unnest([abs(total) >= 99999999999999.995, abs(mean) >= 1000000000000])
    FROM company_capacity
    UNION ALL
    SELECT 'fct_simp_postos', unnest(['tancagem_m3', 'qtde_bico']),
           unnest([abs(capacity) >= 9999999999.995, abs(nozzles) >= 99999999.5])
    FROM station_product_totals
) AS numbers (table_name, column_name, too_large)
WHERE too_large
GROUP BY ALL
