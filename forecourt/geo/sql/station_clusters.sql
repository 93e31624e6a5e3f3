WITH RECURSIVE reached (cnpj, smallest) USING KEY (cnpj) AS (
    SELECT cnpj, cnpj FROM located_stations
    UNION ALL
    SELECT p.other, min(r.smallest)
    FROM reached r
    JOIN close_pairs p ON p.cnpj = r.cnpj AND km <= 0.3
    JOIN recurring.reached known ON known.cnpj = p.other AND r.smallest < known.smallest
    GROUP BY p.other
)
SELECT cnpj, smallest AS cluster_id, count(*) OVER (PARTITION BY smallest) AS cluster_size,
       count(DISTINCT brand) OVER (PARTITION BY smallest) AS cluster_brands
FROM reached JOIN located_stations USING (cnpj)
