WITH given (entity, raw_rows, invalid_ids) AS (
    SELECT 'postos', count(*), 0 FROM raw_stations
    UNION ALL SELECT 'distribuidores', count(*), 0 FROM raw_distributors
    UNION ALL SELECT 'tancagem', count(*), 0 FROM raw_snapshots
    UNION ALL SELECT 'simp_postos', count(*), count(*) FILTER ({cnpj cnpj} IS NULL) FROM raw_products
)
SELECT entity, raw_rows, count(*) FILTER (reason = 'date') AS bad_date,
       count(*) FILTER (reason = 'cnpj') + invalid_ids AS bad_cnpj, count(*) FILTER (reason = 'uf') AS bad_uf,
       raw_rows - count(reason) - row_count AS repeats, row_count AS final_rows
FROM given JOIN run_extract USING (entity) LEFT JOIN rejected_rows USING (entity)
GROUP BY entity, raw_rows, invalid_ids, row_count
