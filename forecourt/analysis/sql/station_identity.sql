WITH RECURSIVE links AS (
    SELECT DISTINCT strict_cnpj AS cnpj, {trim codigo_isimp} AS code
    FROM (
        SELECT cnpj AS raw_cnpj, codigo_isimp FROM raw_stations
        UNION SELECT cnpj, codigo_isimp FROM raw_updates
        UNION SELECT cnpj, codigo_isimp FROM raw_products
    )
    JOIN verified_ids USING (raw_cnpj)
    WHERE strict_cnpj IS NOT NULL AND code <> ''
),
reached AS (
    SELECT cnpj, cnpj AS other FROM links
    UNION
    SELECT r.cnpj, b.cnpj FROM reached r JOIN links a ON a.cnpj = r.other JOIN links b ON b.code = a.code
)
SELECT r.cnpj, min(other) AS site_id, count(DISTINCT other) AS site_cnpjs, count(DISTINCT code) AS site_codes
FROM reached r JOIN links l ON l.cnpj = r.other
GROUP BY r.cnpj
