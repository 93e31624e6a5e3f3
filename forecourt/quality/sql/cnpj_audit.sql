SELECT source_table, raw_cnpj, count(*) AS row_count, cnpj, scientific, check_ok, strict_cnpj,
       cnpj[:2] || '.' || cnpj[3:5] || '.' || cnpj[6:8] || '/' || cnpj[9:12] || '-' || cnpj[13:] AS formatted
FROM (
    SELECT 'station_registry', cnpj FROM raw_stations
    UNION ALL SELECT 'distributor_registry', cnpj FROM raw_distributors
    UNION ALL SELECT 'tank_snapshots', cnpj FROM raw_snapshots
    UNION ALL SELECT 'station_products', cnpj FROM raw_products
) AS written (source_table, raw_cnpj)
JOIN verified_ids USING (raw_cnpj)
GROUP BY ALL
