SELECT brand, stations, first(name ORDER BY levenshtein(brand, name), name) AS suggestion,
       min(levenshtein(brand, name))::INT AS edits, count(name) AS candidates
FROM (FROM brand_coverage WHERE NOT matched AND brand NOT IN ('BANDEIRA BRANCA', 'NAO INFORMADO'))
LEFT JOIN (SELECT DISTINCT nome_reduzido_norm AS name FROM dim_distributors) ON levenshtein(brand, name) <= 2
GROUP BY ALL
