SELECT linha, {trim p.codigo_isimp} AS codigo_isimp, num_autorizacao, {day p.data_publicacao} AS data_publicacao,
       razao_social, {cnpj p.cnpj} AS cnpj, endereco, complemento, bairro, {cep p.cep} AS cep, {uf p.uf} AS uf,
       {trim p.municipio} AS municipio, {fold p.municipio} AS municipio_norm, vinculacao_distribuidor,
       {fold vinculacao_distribuidor} AS vinculacao_distribuidor_norm,
       {day p.data_vinculacao_distribuidor} AS data_vinculacao_distribuidor, produto,
       {fold produto} AS produto_norm, {number p.tancagem_m3} AS tancagem_m3, {number p.qtde_bico} AS qtde_bico,
       delivery, status_pmqc, {coordinate p.latitude} AS latitude, {coordinate p.longitude} AS longitude
FROM raw_products p
WHERE NOT {bad_uf p.uf}
