WITH sums AS (
    SELECT uf, grupo_produtos, 12 * year(snapshot_month) + month(snapshot_month) AS x, sum(tancagem_m3)::DOUBLE AS y
    FROM tank_history
    WHERE uf IS NOT NULL AND tancagem_m3 IS NOT NULL
    GROUP BY ALL
),
future AS (
    SELECT ((SELECT max(snapshot_month) FROM tank_history) + to_months(range::INT))::DATE AS forecast_month FROM range(1, 7)
)
SELECT uf, grupo_produtos, forecast_month, count(*) AS points,
       greatest(avg(y) + regr_slope(y, x) * (12 * year(forecast_month) + month(forecast_month) - avg(x)), 0)
           AS forecast_m3
FROM sums, future
GROUP BY uf, grupo_produtos, forecast_month
HAVING points >= 6
