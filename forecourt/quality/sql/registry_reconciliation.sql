SELECT *
FROM (
    SELECT s.cnpj, unnest(['cnpj', 'uf', 'municipio_norm', 'brand']) AS field_name, codigo_isimp,
           unnest([s.cnpj, s.uf, s.municipio_norm, {fold bandeira}]) AS registry_value,
           unnest([p.cnpj, p.uf, p.municipio_norm, vinculacao_distribuidor_norm]) AS sheet_value
    FROM extract_stations s JOIN first_sheet_rows p USING (codigo_isimp)
)
WHERE registry_value <> sheet_value
UNION ALL
SELECT cnpj, 'no_sheet_row', codigo_isimp, NULL, NULL
FROM extract_stations ANTI JOIN first_sheet_rows USING (codigo_isimp)
