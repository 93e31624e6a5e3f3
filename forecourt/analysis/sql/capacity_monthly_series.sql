WITH months AS (
    SELECT cnpj, snapshot_month, count(*) AS tanks, coalesce(sum(tancagem_m3), 0)::DECIMAL(24, 2) AS m3
    FROM tank_history
    GROUP BY ALL
)
SELECT m.cnpj, m.snapshot_month, nome_reduzido_norm AS distribuidora, m.tanks, m.m3 AS capacity_m3,
       (m.m3 - a.m3)::DECIMAL(24, 2) AS month_change_m3, (m.m3 - b.m3)::DECIMAL(24, 2) AS year_change_m3
FROM months m
LEFT JOIN months a ON a.cnpj = m.cnpj AND a.snapshot_month = m.snapshot_month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.cnpj = m.cnpj AND b.snapshot_month = m.snapshot_month - INTERVAL 12 MONTH
LEFT JOIN dim_distributors d ON d.cnpj = m.cnpj
