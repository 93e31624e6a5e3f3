SELECT cnpj, cod_instalacao, tag, data AS last_seen, date_diff('month', data, max(data) OVER ())::INT AS months_behind,
       tancagem_m3,
       date_diff('month', max(data) OVER (PARTITION BY cnpj, cod_instalacao), max(data) OVER ()) = 0 AS site_reports
FROM tank_fact
QUALIFY months_behind > 0
