WITH old AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM extract_stations)
    UNPIVOT INCLUDE NULLS (old_value FOR field_name IN (COLUMNS(* EXCLUDE cnpj)))
),
new AS (
    FROM (SELECT COLUMNS(* EXCLUDE (recebido_em, outcome))::VARCHAR, recebido_em FROM station_upsert)
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (cnpj, recebido_em))))
)
SELECT cnpj, field_name, old_value, new_value, recebido_em
FROM old JOIN new USING (cnpj, field_name)
WHERE old_value IS DISTINCT FROM new_value
