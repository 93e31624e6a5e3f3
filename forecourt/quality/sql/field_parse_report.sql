WITH typed (source_table, names) AS (VALUES
    ('station_registry', ['data_publicacao', 'data_vinculacao']),
    ('distributor_registry', ['inicio_situacao', 'data_publicacao']),
    ('tank_snapshots', ['data_ref', 'tancagem_m3']),
    ('station_products',
     ['data_publicacao', 'data_vinculacao_distribuidor', 'tancagem_m3', 'qtde_bico', 'latitude', 'longitude'])
),
attempts (source_table, column_name, written, lost) AS (
    SELECT 'station_registry', name, v, {day v} IS NULL
    FROM raw_stations UNPIVOT INCLUDE NULLS (v FOR name IN (data_publicacao, data_vinculacao))
    UNION ALL
    SELECT 'distributor_registry', name, v, {day v} IS NULL
    FROM raw_distributors UNPIVOT INCLUDE NULLS (v FOR name IN (inicio_situacao, data_publicacao))
    UNION ALL
    SELECT 'tank_snapshots', name, v, if(name = 'data_ref', {iso v} IS NULL, {number v} IS NULL)
    FROM raw_snapshots UNPIVOT INCLUDE NULLS (v FOR name IN (data_ref, tancagem_m3))
    UNION ALL
    SELECT 'station_products', name, v,
           CASE WHEN name LIKE 'data%' THEN {day v} IS NULL
                WHEN name LIKE '%itude' THEN {coordinate v} IS NULL
                ELSE {number v} IS NULL END
    FROM raw_products UNPIVOT INCLUDE NULLS (
        v FOR name IN (data_publicacao, data_vinculacao_distribuidor, tancagem_m3, qtde_bico, latitude, longitude))
)
SELECT source_table, column_name, coalesce(sum(n) FILTER (written IS NULL), 0)::BIGINT AS missing,
       coalesce(sum(n) FILTER (NOT lost), 0)::BIGINT AS parsed,
       coalesce(sum(n) FILTER (lost AND written IS NOT NULL), 0)::BIGINT AS unreadable,
       any_value(written ORDER BY n DESC, written) FILTER (lost) AS commonest_unreadable
FROM (SELECT source_table, unnest(names) AS column_name FROM typed)
LEFT JOIN (SELECT *, count(*) AS n FROM attempts GROUP BY ALL) USING (source_table, column_name)
GROUP BY ALL
