SELECT t.*, first_seen
FROM extract_tanks t
JOIN (SELECT cnpj, cod_instalacao, tag, min(data) AS first_seen FROM valid_snapshots GROUP BY ALL) v
  ON (v.cnpj, v.cod_instalacao, v.tag) IS NOT DISTINCT FROM (t.cnpj, t.cod_instalacao, t.tag)
