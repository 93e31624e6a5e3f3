SELECT * EXCLUDE (snapshot_month, arquivo)
FROM monthly_records
QUALIFY data = max(data) OVER (PARTITION BY cnpj, cod_instalacao, tag)
