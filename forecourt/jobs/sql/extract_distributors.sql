SELECT DISTINCT codigo_agente, codigo_isimp, {cnpj d.cnpj} AS cnpj, nome_reduzido,
       {fold nome_reduzido} AS nome_reduzido_norm, razao_social, endereco, bairro, {cep d.cep} AS cep,
       {uf d.uf} AS uf, {trim d.municipio} AS municipio, {fold d.municipio} AS municipio_norm,
       {fold d.situacao} AS situacao, {day d.inicio_situacao} AS inicio_situacao,
       {day d.data_publicacao} AS data_publicacao, tipo_ato, tipo_autorizacao, numero_autorizacao
FROM raw_distributors d
WHERE {cnpj d.cnpj} IS NOT NULL AND NOT {bad_uf d.uf}
