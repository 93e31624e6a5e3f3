SELECT recebido_em::DATE AS received_on, CASE WHEN NOT wrong_state THEN {uf u.uf} END AS uf, count(*) AS received,
       count(*) FILTER (NOT valid) AS invalid, count(*) FILTER (valid AND s.cnpj IS NULL) AS unlisted,
       count(*) FILTER (valid AND {fold u.bandeira} <> {fold s.bandeira}) AS rebranded
FROM (
    SELECT DISTINCT *, {cnpj r.cnpj} AS company, {bad_uf r.uf} AS wrong_state,
           {cnpj r.cnpj} IS NOT NULL AND NOT {bad_uf r.uf} AS valid
    FROM raw_updates r
) u
LEFT JOIN extract_stations s ON s.cnpj = company
GROUP BY 1, 2
