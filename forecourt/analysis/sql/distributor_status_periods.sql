WITH daily AS (
    SELECT cnpj, inicio_situacao AS day, first(situacao ORDER BY data_publicacao DESC, situacao) AS status
    FROM extract_distributors
    WHERE inicio_situacao IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY day)
              - row_number() OVER (PARTITION BY cnpj, status ORDER BY day) AS run
    FROM daily
)
SELECT cnpj, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY cnpj ORDER BY min(day)) AS valid_to,
       status AS situacao,
       coalesce(status IN ('AUTORIZADA', 'AUTORIZADA POR DECISAO JUDICIAL', 'HABILITADA'), false) AS is_ativa
FROM runs
GROUP BY cnpj, status, run
