-- Every spelling of a company id in any source, with its clean form and its flaws.
SELECT raw_cnpj, cnpj, regexp_matches(raw_cnpj, '[eE][+-]?[0-9]') AS scientific,
       coalesce(d[13] = if(r1 < 2, 0, 11 - r1) AND d[14] = if(r2 < 2, 0, 11 - r2), false) AS check_ok,
       CASE WHEN check_ok AND NOT scientific THEN cnpj END AS strict_cnpj
FROM (
    SELECT raw_cnpj, {cnpj raw_cnpj} AS cnpj, string_split(cnpj, '')::INT[] AS d,
           list_dot_product(d[:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS r1,
           list_dot_product(d[:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS r2
    FROM (
        SELECT cnpj FROM raw_stations UNION SELECT cnpj FROM raw_updates UNION SELECT cnpj FROM raw_distributors
        UNION SELECT cnpj FROM raw_snapshots UNION SELECT cnpj FROM raw_products
    ) AS written (raw_cnpj)
)
