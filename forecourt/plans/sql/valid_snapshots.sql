SELECT {iso data_ref} AS data, {cnpj s.cnpj} AS cnpj, nome_empresarial, {uf s.uf} AS uf,
       {trim s.municipio} AS municipio, {fold s.municipio} AS municipio_norm, cod_instalacao,
       {fold s.segmento} AS segmento, {fold s.detalhe_instalacao} AS detalhe_instalacao, tag,
       {fold s.tipo_unidade} AS tipo_unidade, {fold s.grupo_produtos} AS grupo_produtos,
       {number s.tancagem_m3} AS tancagem_m3, arquivo
FROM raw_snapshots s
WHERE {iso data_ref} IS NOT NULL AND {cnpj s.cnpj} IS NOT NULL AND NOT {bad_uf s.uf}
