SELECT snapshot_month, cnpj, cod_instalacao, tag, data, nome_empresarial, uf, municipio, municipio_norm, segmento,
       detalhe_instalacao, tipo_unidade, coalesce(r.grupo_produtos, 'NAO INFORMADO') AS grupo_produtos,
       try_cast(round({exact r.tancagem_m3}, 2) AS DECIMAL(14, 2)) AS tancagem_m3,
       coalesce(segmento IN ('BASES DO RAMO DE COMBUSTIVEIS', 'BASES DO RAMO DE TRR', 'BASES DO RAMO DE AVIACAO',
                             'BASES DO RAMO DE LIQUEFEITOS', 'TERMINAL'), false) AS is_distribuicao
FROM monthly_records r
