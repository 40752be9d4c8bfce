"""Reference SQL (DuckDB dialect) for the catalogue jobs."""

_KEPT = "regexp_replace(price_text, '[^0-9,.]', '', 'g')"
PRICE = rf"""
CASE WHEN price_text IS NULL THEN NULL
     WHEN NOT regexp_matches({_KEPT}, '\d') THEN 0.0
     WHEN regexp_matches({_KEPT}, ',\d\d$') AND NOT contains({_KEPT}, '.')
       THEN try_cast(replace(regexp_replace({_KEPT}, ',(\d\d)$', '.\1'), ',', '') AS DOUBLE)
     ELSE try_cast(replace({_KEPT}, ',', '') AS DOUBLE) END
"""

CATALOG_PRICE_PARSE = f"""
SELECT id, scraped_at, price_text, {PRICE} AS price,
  CASE WHEN contains(price_text, '€') OR contains(price_text, 'EUR') THEN 'EUR'
       WHEN contains(price_text, '£') THEN 'GBP' END AS currency
FROM catalog_products
"""

CURRENT = f"""
WITH s AS (SELECT *, {PRICE} AS price FROM catalog_products),
a AS (SELECT id, min(scraped_at) AS created_at, max(scraped_at) AS updated_at, count(*) AS snapshots FROM s GROUP BY id),
l AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, price_text ASC NULLS LAST, url ASC NULLS LAST) = 1
)
SELECT l.id, upper(left(md5(l.name), 12)) AS sku, l.url, l.name, l.category, l.price, l.available, l.rating, l.tags,
  l.comments, a.created_at, a.updated_at, a.snapshots
FROM l JOIN a USING (id)
"""

PRODUCT_LATEST_UPSERT = CURRENT

PRICE_HISTORY_30D = f"""
WITH m AS (SELECT max(scraped_at) AS t FROM catalog_products)
SELECT id, scraped_at, {PRICE} AS price FROM catalog_products, m
WHERE scraped_at > t - INTERVAL 30 DAY AND scraped_at <= t AND price_text IS NOT NULL
"""

PRODUCT_PRICE_CHANGES = f"""
WITH s AS (
  SELECT id, scraped_at, {PRICE} AS price,
    lag({PRICE}) OVER (PARTITION BY id ORDER BY scraped_at, price_text, url) AS previous_price
  FROM catalog_products WHERE price_text IS NOT NULL
)
SELECT id, scraped_at, previous_price, price, price - previous_price AS change,
  CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS pct_change
FROM s WHERE previous_price IS NOT NULL AND price <> previous_price
"""

VALUE_RANKING = f"""
WITH c AS (SELECT *, rating / (price / 100) AS value_score FROM ({CURRENT}) WHERE price > 0 AND rating > 0)
SELECT CAST(row_number() OVER (ORDER BY value_score DESC, id) AS INTEGER) AS rank, id, name, price, rating, value_score
FROM c ORDER BY value_score DESC, id LIMIT 10
"""

_TAGS = f"""
SELECT id, coalesce(category, 'Unknown') AS category,
  list_filter(list_distinct(coalesce(tags, []::VARCHAR[])), lambda x: x IS NOT NULL) AS tagset
FROM ({CURRENT})
"""

TAG_PROFILE = f"""
WITH t AS (SELECT category, unnest(tagset) AS tag FROM ({_TAGS})),
c AS (SELECT category, tag, count(*) AS products FROM t GROUP BY ALL)
SELECT category, tag, products, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY products DESC, tag) AS rank FROM c
) WHERE rank <= 3
"""

TAG_COOCCURRENCE = f"""
WITH t AS (SELECT id, unnest(tagset) AS tag FROM ({_TAGS}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS products
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL
"""

COMMENTS_UNWIND = f"""
WITH c AS (SELECT id, comments FROM ({CURRENT}) WHERE comments IS NOT NULL AND len(comments) > 0),
u AS (SELECT id, unnest(range(1, len(comments) + 1)) AS position, comments FROM c)
SELECT id, CAST(position AS INTEGER) AS position, comments[position].user AS "user",
  comments[position].comment AS comment
FROM u
"""

CATEGORY_PRICE_QUARTILES = f"""
SELECT coalesce(category, 'Unknown') AS category, count(*) AS products,
  quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3,
  min(price) AS min_price, max(price) AS max_price
FROM ({CURRENT}) WHERE price > 0 GROUP BY 1
"""

PRODUCT_DOCUMENT_UPDATES = f"""
WITH c AS ({CURRENT}), u AS (
  SELECT *, coalesce(rating >= 4, false) AS good,
    list_filter(comments, lambda x: x.comment IS DISTINCT FROM 'bof') AS kept FROM c)
SELECT id, CASE WHEN good THEN list_append(coalesce(tags, []), 'recommande') ELSE tags END AS tags,
  kept AS comments, good OR coalesce(len(kept) < len(comments), false) AS changed
FROM u
"""
