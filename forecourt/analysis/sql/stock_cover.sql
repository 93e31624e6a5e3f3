SELECT *, median(cover_days) OVER (PARTITION BY uf, produto_norm) AS state_cover_days
FROM (
    SELECT *, CASE WHEN capacity_m3 > 0 AND daily_m3 > 0 THEN capacity_m3 / daily_m3 END AS cover_days,
           CASE WHEN capacity_m3 > 0 AND peak_daily_m3 > 0 THEN capacity_m3 / peak_daily_m3 END AS peak_cover_days
    FROM (
        SELECT codigo_isimp, produto_norm, uf, count(*) AS months,
               sum(volume_m3)::DOUBLE / sum(day(last_day(sales_month))) AS daily_m3,
               max(volume_m3::DOUBLE / day(last_day(sales_month))) AS peak_daily_m3
        FROM station_sales_fact GROUP BY ALL
    )
    LEFT JOIN (
        SELECT codigo_isimp, produto_norm, sum(tancagem_m3)::DOUBLE AS capacity_m3
        FROM station_product_fact GROUP BY ALL
    ) USING (codigo_isimp, produto_norm)
)
