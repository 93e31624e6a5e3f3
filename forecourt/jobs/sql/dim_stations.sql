SELECT s.codigo_isimp, s.cnpj, s.razao_social, s.bandeira, p.vinculacao_distribuidor,
       p.vinculacao_distribuidor_norm, s.uf, s.municipio, s.municipio_norm, s.cep, s.endereco, s.complemento,
       s.bairro, try_cast(round({exact p.latitude}, 6) AS DECIMAL(10, 6)) AS latitude,
       try_cast(round({exact p.longitude}, 6) AS DECIMAL(10, 6)) AS longitude, p.status_pmqc,
       s.data_publicacao, s.data_vinculacao
FROM extract_stations s
LEFT JOIN first_sheet_rows p ON p.codigo_isimp = s.codigo_isimp
