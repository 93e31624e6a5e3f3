SELECT *
FROM (
    SELECT {trim s.codigo_isimp} AS codigo_isimp, autorizacao, {day s.data_publicacao} AS data_publicacao,
           razao_social, {cnpj s.cnpj} AS cnpj, endereco, complemento, bairro, {padded s.cep} AS cep,
           {uf s.uf} AS uf, {trim s.municipio} AS municipio, {fold s.municipio} AS municipio_norm, bandeira,
           {day s.data_vinculacao} AS data_vinculacao
    FROM raw_stations s
    WHERE NOT {bad_uf s.uf}
)
WHERE cnpj IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj
    ORDER BY data_publicacao DESC, codigo_isimp, autorizacao, razao_social, endereco, complemento, bairro, cep,
             uf, municipio, municipio_norm, bandeira, data_vinculacao) = 1
