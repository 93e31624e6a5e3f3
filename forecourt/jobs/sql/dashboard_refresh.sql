SELECT 'kpis' AS result_name, count(*) AS row_count FROM kpis
UNION ALL SELECT 'density_per_capita', count(*) FROM density_per_capita
UNION ALL SELECT 'top_brands', count(*) FROM top_brands
UNION ALL SELECT 'map_points', count(*) FROM map_points
UNION ALL SELECT 'top_companies', count(*) FROM top_companies
UNION ALL SELECT 'capacity_by_segment', count(*) FROM capacity_by_segment
UNION ALL SELECT 'capacity_by_product', count(*) FROM capacity_by_product
UNION ALL SELECT 'infra_market', count(*) FROM infra_market
UNION ALL SELECT 'distributor_list', count(*) FROM distributor_list
UNION ALL SELECT 'product_coverage', count(*) FROM product_coverage
