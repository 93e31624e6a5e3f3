WITH steps AS (
    SELECT snapshot_month, lag(snapshot_month) OVER (ORDER BY snapshot_month) AS previous_month
    FROM tank_history
    GROUP BY snapshot_month
    QUALIFY previous_month IS NOT NULL
),
compared AS (
    SELECT s.snapshot_month, previous_month, cnpj, cod_instalacao, tag,
           max(coalesce(tancagem_m3, 0)) FILTER (h.snapshot_month = previous_month) AS old,
           max(coalesce(tancagem_m3, 0)) FILTER (h.snapshot_month = s.snapshot_month) AS new
    FROM steps s JOIN tank_history h ON h.snapshot_month IN (s.snapshot_month, previous_month)
    GROUP BY ALL
)
SELECT snapshot_month, previous_month, sum(old)::DECIMAL(24, 2) AS opening_m3,
       count(*) FILTER (old IS NULL) AS added_tanks,
       coalesce(sum(new) FILTER (old IS NULL), 0)::DECIMAL(24, 2) AS added_m3,
       count(*) FILTER (new IS NULL) AS removed_tanks,
       coalesce(sum(old) FILTER (new IS NULL), 0)::DECIMAL(24, 2) AS removed_m3,
       count(*) FILTER (new <> old) AS resized_tanks, coalesce(sum(new - old), 0)::DECIMAL(24, 2) AS resized_m3,
       sum(new)::DECIMAL(24, 2) AS closing_m3
FROM compared
GROUP BY ALL
