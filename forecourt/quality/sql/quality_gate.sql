SELECT check_name, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold,
       coalesce(observed >= threshold, false) AS passed
FROM (
    SELECT 'cnpj_postos', avg(({cnpj cnpj} IS NOT NULL)::INT), 0.95 FROM raw_stations
    UNION ALL SELECT 'cnpj_distribuidores', avg(({cnpj cnpj} IS NOT NULL)::INT), 0.95 FROM raw_distributors
    UNION ALL SELECT 'cnpj_tancagem', avg(({cnpj cnpj} IS NOT NULL)::INT), 0.95 FROM raw_snapshots
    UNION ALL SELECT 'cnpj_simp_postos', avg(({cnpj cnpj} IS NOT NULL)::INT), 0.95 FROM raw_products
    UNION ALL SELECT 'coordinates', avg((latitude + longitude IS NOT NULL)::INT), 0.8 FROM dim_stations
    UNION ALL SELECT 'station_codes', count(DISTINCT codigo_isimp) / nullif(count(*), 0), 1 FROM dim_stations
    UNION ALL SELECT 'states', count(*), 27 FROM extract_population
) AS checks (check_name, observed, threshold)
