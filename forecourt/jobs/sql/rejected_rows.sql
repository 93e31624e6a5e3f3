SELECT *
FROM (
    SELECT 'postos' AS entity,
           CASE WHEN {cnpj r.cnpj} IS NULL THEN 'cnpj' WHEN {bad_uf r.uf} THEN 'uf' END AS reason,
           codigo_isimp AS raw_code, data_publicacao AS raw_date, cnpj AS raw_cnpj, uf AS raw_uf
    FROM raw_stations r
    UNION ALL
    SELECT 'distribuidores', CASE WHEN {cnpj r.cnpj} IS NULL THEN 'cnpj' WHEN {bad_uf r.uf} THEN 'uf' END,
           codigo_isimp, data_publicacao, cnpj, uf
    FROM raw_distributors r
    UNION ALL
    SELECT 'tancagem',
           CASE WHEN {iso data_ref} IS NULL THEN 'date'
                WHEN {cnpj r.cnpj} IS NULL THEN 'cnpj'
                WHEN {bad_uf r.uf} THEN 'uf' END,
           cod_instalacao, data_ref, cnpj, uf
    FROM raw_snapshots r
    UNION ALL
    SELECT 'simp_postos', CASE WHEN {bad_uf r.uf} THEN 'uf' END, codigo_isimp, data_publicacao, cnpj, uf
    FROM raw_products r
)
WHERE reason IS NOT NULL
