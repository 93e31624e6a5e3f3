WITH timed AS (
    SELECT arquivo, data, EXISTS (
        SELECT 1 FROM valid_snapshots e
        WHERE e.cnpj = v.cnpj AND e.cod_instalacao IS NOT DISTINCT FROM v.cod_instalacao
          AND e.tag IS NOT DISTINCT FROM v.tag AND e.arquivo < v.arquivo AND e.data > v.data) AS late
    FROM valid_snapshots v
)
SELECT arquivo, raw_rows, count(data) AS valid_rows, min(data) AS first_date, max(data) AS last_date,
       count(*) FILTER (late) AS late_rows, coalesce(kept, 0) AS current_tanks
FROM (SELECT arquivo, count(*) AS raw_rows FROM raw_snapshots GROUP BY ALL)
LEFT JOIN (SELECT arquivo, count(*) AS kept FROM tank_incremental_merge GROUP BY ALL) USING (arquivo)
LEFT JOIN timed USING (arquivo)
GROUP BY ALL
