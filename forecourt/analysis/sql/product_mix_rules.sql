WITH RECURSIVE offers AS (
    SELECT DISTINCT codigo_isimp, produto_norm AS product FROM station_product_fact WHERE produto_norm IS NOT NULL
),
subsets AS (
    SELECT codigo_isimp, [product] AS items FROM offers
    UNION ALL
    SELECT s.codigo_isimp, list_append(items, product)
    FROM subsets s JOIN offers o ON o.codigo_isimp = s.codigo_isimp AND product > items[-1]
),
counted AS (SELECT items, count(*) AS n FROM subsets GROUP BY ALL)
SELECT array_to_string(given.items, '|') AS antecedent, consequent, whole.n AS stations, whole.n / baskets AS support,
       whole.n / given.n AS confidence, confidence / (alone.n / baskets) AS lift
FROM (SELECT *, unnest(items) AS consequent, (SELECT count(DISTINCT codigo_isimp) FROM offers) AS baskets FROM counted) whole
JOIN counted given ON given.items = list_filter(whole.items, lambda item: item <> consequent)
JOIN counted alone ON alone.items = [consequent]
WHERE 100 * whole.n >= baskets AND 10 * whole.n >= 6 * given.n
