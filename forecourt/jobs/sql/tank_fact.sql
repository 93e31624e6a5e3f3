SELECT * EXCLUDE snapshot_month
FROM tank_history
QUALIFY data = max(data) OVER (PARTITION BY cnpj, cod_instalacao, tag)
