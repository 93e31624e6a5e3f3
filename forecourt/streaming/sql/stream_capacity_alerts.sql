SELECT cnpj, cod_instalacao, tag, snapshot_month, lag(snapshot_month) OVER months AS previous_month,
       lag(tancagem_m3) OVER months AS previous_m3, tancagem_m3
FROM tank_history
WHERE tancagem_m3 > 0
WINDOW months AS (PARTITION BY cnpj, cod_instalacao, tag ORDER BY snapshot_month)
QUALIFY 4 * abs(tancagem_m3 - previous_m3) > previous_m3
