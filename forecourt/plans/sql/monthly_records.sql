-- The record of each tank and month, with the first file that holds it.
SELECT date_trunc('month', data)::DATE AS snapshot_month, *
FROM valid_snapshots
QUALIFY row_number() OVER (
    PARTITION BY cnpj, cod_instalacao, tag, date_trunc('month', data)
    ORDER BY data DESC, nome_empresarial, uf, municipio, municipio_norm, segmento, detalhe_instalacao,
             tipo_unidade, grupo_produtos, tancagem_m3, arquivo) = 1
