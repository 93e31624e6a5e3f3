SELECT *, CASE WHEN cnpj NOT IN (SELECT cnpj FROM extract_stations) THEN 'inserted'
               WHEN recebido_em IS NOT NULL THEN 'updated'
               ELSE 'kept' END AS outcome
FROM (
    SELECT *, NULL::TIMESTAMP AS recebido_em FROM extract_stations
    UNION ALL
    SELECT {trim codigo_isimp}, autorizacao, {day data_publicacao}, razao_social, {cnpj cnpj}, endereco,
           complemento, bairro, {padded cep}, {uf uf}, {trim municipio}, {fold municipio}, bandeira,
           {day data_vinculacao}, recebido_em
    FROM raw_updates u
    WHERE {cnpj cnpj} IS NOT NULL AND NOT {bad_uf u.uf}
)
QUALIFY row_number() OVER (
    PARTITION BY cnpj
    ORDER BY data_publicacao DESC, recebido_em DESC, codigo_isimp, autorizacao, razao_social, endereco,
             complemento, bairro, cep, uf, municipio, bandeira, data_vinculacao) = 1
