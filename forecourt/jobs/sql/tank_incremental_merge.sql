SELECT f.*, r.arquivo
FROM tank_fact f
JOIN monthly_records r
  ON (r.cnpj, r.cod_instalacao, r.tag, r.data) IS NOT DISTINCT FROM (f.cnpj, f.cod_instalacao, f.tag, f.data)
