"""Reference SQL for the sales jobs."""

LINEITEM_PRICE_BANDS = """
SELECT l_orderkey::BIGINT AS l_orderkey, l_linenumber::INT AS l_linenumber, l_extendedprice::DOUBLE AS l_extendedprice,
  CASE WHEN l_extendedprice < 25000 THEN '0-25000' WHEN l_extendedprice < 50000 THEN '25000-50000'
       WHEN l_extendedprice < 75000 THEN '50000-75000' ELSE '75000-100000' END AS band
FROM lineitem WHERE l_extendedprice BETWEEN 0 AND 100000
"""

SALES_PROFITABILITY = """
WITH g AS (
  SELECT department, CASE WHEN discount > 0.2 THEN 'Remise forte' WHEN discount > 0 THEN 'Remise faible'
                          WHEN discount <= 0 THEN 'Pas de remise' END AS discount_level,
         count(*) AS sales_count, sum(sales) AS revenue, sum(profit) AS profit
  FROM store_sales GROUP BY ALL)
SELECT *, CASE WHEN revenue <> 0 THEN profit / revenue END AS margin,
  profit * CASE department WHEN 'Technology' THEN 1.5 WHEN 'Furniture' THEN 1.2 ELSE 1.0 END AS weighted_profit
FROM g
"""

SALES_AVERAGE_DISCOUNTS = """
SELECT region, department, count(*) AS sales_count, avg(discount) AS mean_discount,
  sum(discount * sales) / nullif(sum(sales), 0) AS weighted_discount
FROM store_sales WHERE discount IS NOT NULL AND sales IS NOT NULL GROUP BY region, department
"""

LOGIN_LOG_PARSE = r"""
WITH p AS (
  SELECT log_message, regexp_extract(log_message, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS logged_at,
    regexp_extract(log_message, '\[(INFO|ERROR|WARNING)\]', 1) AS level,
    regexp_extract(log_message, 'User: ([a-z0-9._-]+@[a-z0-9.-]+)', 1) AS email,
    regexp_extract(log_message, 'IP: ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})', 1) AS ip,
    regexp_extract(log_message, 'logged in|failed login') AS action
  FROM login_log)
SELECT log_message, logged_at, level, email, split_part(email, '@', 1) AS username, split_part(email, '@', 2) AS domain, ip, action,
  CASE WHEN regexp_full_match(email, '.*@.+\.[a-z]{2,}') THEN 'OUI' ELSE 'NON' END AS email_valid
FROM p
"""
