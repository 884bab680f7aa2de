"""Reference SQL (DuckDB dialect) for the data-quality checks.

The statements read the bronze tables, the published silver tables (named
silver_customers and so on) and the published gold tables.
"""

from layerhouse.plans.gold_sql import over_gold
from layerhouse.sources.tables import BRONZE_SCHEMAS, BRONZE_TABLES


GENDER_CONFLICTS_SQL = """
SELECT DISTINCT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON c.cst_key = d.cid
WHERE c.cst_gndr <> 'n/a' AND d.gen <> 'n/a' AND c.cst_gndr <> d.gen"""

CUSTOMER_KEY_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL)
SELECT 'id' AS side, CAST(cst_id AS VARCHAR) AS value, count(*) AS others FROM r GROUP BY cst_id HAVING count(*) > 1
UNION ALL
SELECT 'key', cst_key, count(*) FROM r GROUP BY cst_key HAVING count(*) > 1"""

ORPHAN_SALES_SQL = over_gold("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN NOT p AND NOT c THEN 'both' WHEN NOT p THEN 'product' ELSE 'customer' END AS reason
FROM (SELECT s.*,
             EXISTS (SELECT 1 FROM dim_products d WHERE d.product_number = s.sls_prd_key) AS p,
             EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = s.sls_cust_id) AS c
      FROM silver_sales s) t
WHERE NOT p OR NOT c""")

DUPLICATE_ERP_MATCHES_SQL = """
SELECT c.cst_id, c.cst_key, coalesce(d.n, 0) AS demographic_rows, coalesce(l.n, 0) AS location_rows,
       greatest(coalesce(d.n, 0), 1) * greatest(coalesce(l.n, 0), 1) AS dim_rows
FROM silver_customers c
LEFT JOIN (SELECT cid, count(*) AS n FROM silver_demographics GROUP BY cid) d ON c.cst_key = d.cid
LEFT JOIN (SELECT cid, count(*) AS n FROM silver_locations GROUP BY cid) l ON c.cst_key = l.cid
WHERE coalesce(d.n, 0) > 1 OR coalesce(l.n, 0) > 1"""

REVENUE_RECONCILIATION_SQL = """
WITH line AS (
  SELECT *, coalesce(sls_sales, 0) AS r,
         coalesce(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                       THEN sls_quantity * abs(sls_price) ELSE sls_sales END, 0) AS s,
         CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(sls_order_dt // 10000 AS INTEGER) END AS year,
         greatest((SELECT count(*) FROM dim_products d WHERE d.product_number = sls_prd_key), 1) AS p,
         greatest((SELECT count(*) FROM dim_customers d WHERE d.customer_id = sls_cust_id), 1) AS c,
         row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
                                         sls_sales, sls_quantity, sls_price) AS copy
  FROM crm_prd_sales_details),
gold AS (SELECT CAST(year(order_date) AS INTEGER) AS year, coalesce(sum(sales_amount), 0) AS revenue FROM fact_sales GROUP BY 1)
SELECT line.year, CAST(sum(r) AS BIGINT) AS raw_revenue, CAST(sum(s - r) AS BIGINT) AS repaired,
       CAST(sum(s * (p - 1)) AS BIGINT) AS product_repeats, CAST(sum(s * p * (c - 1)) AS BIGINT) AS customer_repeats,
       CAST(any_value(revenue) AS BIGINT) AS gold_revenue, CAST(coalesce(sum(s) FILTER (WHERE copy > 1), 0) AS BIGINT) AS copied_revenue
FROM line JOIN gold ON line.year IS NOT DISTINCT FROM gold.year GROUP BY line.year"""

PRODUCT_VERSION_ANOMALIES_SQL = """
SELECT prd_key, count(*) AS versions, count(DISTINCT cat_id) AS prefixes,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
       count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_starts,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS inverted
FROM silver_products WHERE prd_key IS NOT NULL GROUP BY prd_key
HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) > 1 OR count(*) FILTER (WHERE prd_start_dt IS NULL) > 0
    OR count(*) FILTER (WHERE prd_end_dt < prd_start_dt) > 0"""

UNMATCHED_ERP_IDS_SQL = """
SELECT 'demographics' AS source, cid, count(*) AS rows FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = d.cid) GROUP BY cid
UNION ALL
SELECT 'locations', cid, count(*) FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = l.cid) GROUP BY cid"""

_SILVER_OF = {
    "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
    "crm_prd_sales_details": "silver_sales", "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories",
}


def _reconcile(table: str) -> str:
    null_key = f"(SELECT count(*) FROM {table} WHERE cst_id IS NULL)" if table == "crm_cust_info" else "0"
    return f"""SELECT '{table}' AS table_name, b AS bronze_rows, s AS silver_rows, n AS dropped_null_key,
       b - s - n AS dropped_older, d AS distinct_bronze_rows
FROM (SELECT (SELECT count(*) FROM {table}) AS b, (SELECT count(*) FROM {_SILVER_OF[table]}) AS s,
             CAST({null_key} AS BIGINT) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) x) AS d) t"""


LAYER_ROW_RECONCILIATION_SQL = "\nUNION ALL\n".join(_reconcile(t) for t in BRONZE_TABLES)


def _profile(table: str) -> str:
    parts = []
    for f in BRONZE_SCHEMAS[table].fields:
        c = f.name
        if f.dataType.simpleString() == "string":
            extra = (f"count(*) FILTER (WHERE trim({c}, ' ') = ''), CAST(min(length({c})) AS INTEGER), "
                     f"CAST(max(length({c})) AS INTEGER)")
        else:
            extra = "CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)"
        parts.append(f"SELECT '{table}', '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), {extra} FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_profile(t) for t in BRONZE_TABLES)
    + ") t(table_name, column_name, rows, nulls, distinct_values, blanks, min_length, max_length)"
)

CUSTOMER_HISTORY_RANGES_SQL = """
WITH v AS (
  SELECT DISTINCT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL)
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname, cst_lastname,
       cst_marital_status, cst_gndr, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER w - 1 AS DATE) AS valid_to,
       lead(cst_create_date) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS LAST, cst_key ASC NULLS LAST,
             cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
             cst_gndr ASC NULLS LAST)"""

PRODUCT_COST_HISTORY_SQL = """
SELECT prd_key, prd_id, prd_start_dt, prd_cost, lag(prd_cost) OVER w AS previous_cost,
       prd_cost - lag(prd_cost) OVER w AS cost_change
FROM silver_products WHERE prd_key IS NOT NULL
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST,
             cat_id ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST,
             prd_end_dt ASC NULLS LAST)"""

SALES_AT_PRODUCT_VERSION_SQL = """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales, s.sls_quantity,
       p.prd_id, p.cat_id, p.prd_cost
FROM silver_sales s
LEFT JOIN silver_products p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)"""
