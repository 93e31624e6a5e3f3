SELECT snapshot_month, uf, segmento, count(*) AS tanks, coalesce(sum(tancagem_m3), 0)::DECIMAL(24, 2) AS capacity_m3
FROM tank_history
GROUP BY ALL
