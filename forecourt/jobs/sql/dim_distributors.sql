SELECT cnpj, codigo_agente, codigo_isimp, nome_reduzido, nome_reduzido_norm, razao_social, uf, regiao, municipio,
       municipio_norm, cep, endereco, bairro, situacao,
       coalesce(situacao IN ('AUTORIZADA', 'AUTORIZADA POR DECISAO JUDICIAL', 'HABILITADA'), false) AS is_ativa,
       inicio_situacao, data_publicacao, tipo_autorizacao, numero_autorizacao
FROM extract_distributors
LEFT JOIN state_list USING (uf)
QUALIFY row_number() OVER (
    PARTITION BY cnpj
    ORDER BY data_publicacao DESC, codigo_agente, codigo_isimp, nome_reduzido, razao_social, uf, municipio, cep,
             endereco, bairro, situacao, inicio_situacao, tipo_autorizacao, numero_autorizacao) = 1
