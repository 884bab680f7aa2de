"""Reference SQL (DuckDB dialect) for the reports over the gold star.

The statements read the published tables dim_customers, dim_products and
fact_sales, and ``star``: the fact left-joined to both dimensions on the
surrogate keys.
"""

STAR_CTE = """
star AS (
  SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country,
         c.marital_status, c.gender, c.birthdate, c.create_date,
         p.product_id, p.product_number, p.product_name, p.category_id, p.category, p.subcategory,
         p.maintenance, p.cost, p.product_line, p.start_date
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)"""


def over_gold(select: str) -> str:
    """A query over the gold tables and ``star``."""
    return f"WITH {STAR_CTE}\n{select}"


REVENUE_BY_COUNTRY_CATEGORY_SQL = over_gold("""
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM star GROUP BY country, category""")

CATEGORY_SHARE_OF_REVENUE_SQL = over_gold("""
SELECT category, subcategory, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS share
FROM (SELECT category, subcategory, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM star GROUP BY category, subcategory) t""")

CUSTOMERS_BY_COUNTRY_SQL = over_gold("""
SELECT country, count(*) AS customer_rows, count(DISTINCT customer_id) AS customers
FROM dim_customers GROUP BY country""")

MONTHLY_SALES_BY_PRODUCT_LINE_SQL = over_gold("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_line,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2""")

YEARLY_REVENUE_BY_CATEGORY_SQL = over_gold("""
SELECT year, category, revenue,
       CASE WHEN revenue IS NULL OR sum(revenue) OVER (PARTITION BY year) IS NULL
                 OR sum(revenue) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY year) END AS share
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, category, CAST(sum(sales_amount) AS BIGINT) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2) t""")

REVENUE_ROLLUP_SQL = over_gold("""
SELECT 'detail' AS level, country, category, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines
FROM star GROUP BY country, category
UNION ALL
SELECT 'country', country, NULL, CAST(sum(sales_amount) AS BIGINT), count(*) FROM star GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(sales_amount) AS BIGINT), count(*) FROM star""")

TOP_PRODUCTS_BY_CATEGORY_SQL = over_gold("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_key ASC) AS rank
  FROM (SELECT product_key, any_value(category) AS category, any_value(product_name) AS product_name,
               CAST(sum(sales_amount) AS BIGINT) AS revenue
        FROM star WHERE product_key IS NOT NULL GROUP BY product_key) p) r
WHERE rank <= 5""")

TOP_CUSTOMERS_BY_REVENUE_SQL = over_gold("""
SELECT CAST(rank AS INTEGER) AS rank, customer_key, customer_id, first_name, last_name, country, revenue, orders FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_key ASC) AS rank
  FROM (SELECT customer_key, any_value(customer_id) AS customer_id, any_value(first_name) AS first_name,
               any_value(last_name) AS last_name, any_value(country) AS country,
               CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT order_number) AS orders
        FROM star WHERE customer_key IS NOT NULL GROUP BY customer_key) c) r
WHERE rank <= 20""")

CUSTOMER_LIFETIME_SUMMARY_SQL = over_gold("""
SELECT d.customer_key, d.customer_id,
       count(DISTINCT f.order_number) AS orders, count(f.customer_key) AS lines,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customers d LEFT JOIN fact_sales f ON f.customer_key = d.customer_key
GROUP BY d.customer_key, d.customer_id""")

SALES_BY_AGE_BAND_SQL = over_gold("""
SELECT age_band, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines,
       count(DISTINCT customer_key) AS customers
FROM (SELECT *, CASE WHEN birthdate IS NULL OR customer_key IS NULL THEN 'unknown'
                     WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                     WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band
      FROM (SELECT *, 2026 - year(birthdate)
                      - CASE WHEN month(birthdate) > 1 OR day(birthdate) > 1 THEN 1 ELSE 0 END AS age
            FROM star) a) b
GROUP BY age_band""")

SALES_BY_GENDER_MARITAL_SQL = over_gold("""
SELECT gender, marital_status, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines,
       count(DISTINCT customer_key) AS customers
FROM star GROUP BY gender, marital_status""")

ORDER_LEAD_TIMES_SQL = over_gold("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       avg(ship_date - order_date) AS avg_ship_days, avg(due_date - order_date) AS avg_due_days,
       count(*) FILTER (WHERE ship_date > due_date) AS late_lines
FROM star WHERE order_date IS NOT NULL GROUP BY 1""")

ORDER_SUMMARY_SQL = over_gold("""
SELECT order_number, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, min(order_date) AS order_date, min(customer_key) AS customer_key
FROM star GROUP BY order_number""")

RUNNING_MONTHLY_REVENUE_SQL = over_gold("""
SELECT month, revenue, CAST(sum(revenue) OVER (ORDER BY month) AS BIGINT) AS running_revenue
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1) t""")

PRODUCT_YOY_PERFORMANCE_SQL = over_gold("""
SELECT a.product_key, a.year, a.product_name, a.revenue,
       avg(a.revenue) OVER (PARTITION BY a.product_key) AS avg_revenue,
       b.revenue AS prev_revenue, a.revenue - b.revenue AS change
FROM (SELECT product_key, CAST(year(order_date) AS INTEGER) AS year, any_value(product_name) AS product_name,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
      FROM star WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (SELECT product_key, CAST(year(order_date) AS INTEGER) AS year,
                  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
           FROM star WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) b
  ON a.product_key = b.product_key AND b.year = a.year - 1""")

NEW_CUSTOMERS_BY_MONTH_SQL = over_gold("""
SELECT month, count(*) AS new_customers
FROM (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS month
      FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) f
GROUP BY month""")

COHORT_RETENTION_SQL = f"""WITH {STAR_CTE},
bm AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
       FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
co AS (SELECT customer_key, min(month) AS cohort_month FROM bm GROUP BY customer_key),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT co.cohort_month,
       CAST((year(bm.month) - year(co.cohort_month)) * 12 + month(bm.month) - month(co.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(sz.cohort_size) AS cohort_size
FROM bm JOIN co USING (customer_key) JOIN sz USING (cohort_month)
GROUP BY 1, 2"""

REPEAT_PURCHASE_RATE_SQL = over_gold("""
SELECT year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, customer_key, count(DISTINCT order_number) AS n
      FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) t
GROUP BY year""")

PRODUCT_MARGIN_BY_CATEGORY_SQL = over_gold("""
SELECT category, revenue, cost_total, revenue - cost_total AS margin
FROM (SELECT category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(CAST(quantity AS BIGINT) * cost), 0) AS BIGINT) AS cost_total
      FROM star GROUP BY category) t""")

LATE_SHIPMENTS_SQL = over_gold("""
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date,
       CAST(ship_date - due_date AS INTEGER) AS days_late
FROM fact_sales WHERE ship_date > due_date""")

DAYS_BETWEEN_ORDERS_SQL = over_gold("""
SELECT customer_key, count(*) AS order_dates,
       CASE WHEN count(*) >= 2 THEN CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) END AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_key, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM star
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) d) g
GROUP BY customer_key""")

CUSTOMER_RFM_SCORES_SQL = over_gold("""
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM (SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
             count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM star WHERE customer_key IS NOT NULL GROUP BY customer_key
      HAVING max(order_date) IS NOT NULL) per""")


PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH items AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_number IS NOT DISTINCT FROM b.order_number AND a.product_key < b.product_key
GROUP BY ALL HAVING count(*) >= 2"""

OPEN_ORDER_BACKLOG_SQL = """
WITH waiting AS (
  SELECT CAST(unnest(generate_series(sls_order_dt, sls_ship_dt - 1, INTERVAL 1 DAY)) AS DATE) AS day, sls_ord_num, sls_sales, sls_order_dt
  FROM silver_sales WHERE sls_ship_dt > sls_order_dt)
SELECT day, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS amount,
       CAST(day - min(sls_order_dt) AS INTEGER) AS oldest_days
FROM waiting GROUP BY day"""
