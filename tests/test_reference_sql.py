"""Each Spark job equals its reference SQL (run in DuckDB) as a multiset of rows.

Runs on the smallest tables, on the tables with NULLs, copies and repeated
keys ("odd"), and on sf0.01.
"""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, data_dir, duck_warehouse, rows_of_duck, rows_of_spark
from layerhouse.plans import gold_sql, history, quality, quality_sql, reports

CASES = [
    ("revenue_by_country_category", reports.revenue_by_country_category,
     gold_sql.REVENUE_BY_COUNTRY_CATEGORY_SQL),
    ("category_share_of_revenue", reports.category_share_of_revenue, gold_sql.CATEGORY_SHARE_OF_REVENUE_SQL),
    ("customers_by_country", reports.customers_by_country, gold_sql.CUSTOMERS_BY_COUNTRY_SQL),
    ("monthly_sales_by_product_line", reports.monthly_sales_by_product_line, gold_sql.MONTHLY_SALES_BY_PRODUCT_LINE_SQL),
    ("yearly_revenue_by_category", reports.yearly_revenue_by_category, gold_sql.YEARLY_REVENUE_BY_CATEGORY_SQL),
    ("revenue_rollup", reports.revenue_rollup, gold_sql.REVENUE_ROLLUP_SQL),
    ("top_products_by_category", reports.top_products_by_category, gold_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    ("top_customers_by_revenue", reports.top_customers_by_revenue, gold_sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("customer_lifetime_summary", reports.customer_lifetime_summary, gold_sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("sales_by_age_band", reports.sales_by_age_band, gold_sql.SALES_BY_AGE_BAND_SQL),
    ("sales_by_gender_marital", reports.sales_by_gender_marital, gold_sql.SALES_BY_GENDER_MARITAL_SQL),
    ("order_lead_times", reports.order_lead_times, gold_sql.ORDER_LEAD_TIMES_SQL),
    ("order_summary", reports.order_summary, gold_sql.ORDER_SUMMARY_SQL),
    ("running_monthly_revenue", reports.running_monthly_revenue, gold_sql.RUNNING_MONTHLY_REVENUE_SQL),
    ("product_yoy_performance", reports.product_yoy_performance, gold_sql.PRODUCT_YOY_PERFORMANCE_SQL),
    ("new_customers_by_month", reports.new_customers_by_month, gold_sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    ("cohort_retention", reports.cohort_retention, gold_sql.COHORT_RETENTION_SQL),
    ("repeat_purchase_rate", reports.repeat_purchase_rate, gold_sql.REPEAT_PURCHASE_RATE_SQL),
    ("product_margin_by_category", reports.product_margin_by_category, gold_sql.PRODUCT_MARGIN_BY_CATEGORY_SQL),
    ("late_shipments", reports.late_shipments, gold_sql.LATE_SHIPMENTS_SQL),
    ("days_between_orders", reports.days_between_orders, gold_sql.DAYS_BETWEEN_ORDERS_SQL),
    ("customer_rfm_scores", reports.customer_rfm_scores, gold_sql.CUSTOMER_RFM_SCORES_SQL),
    ("product_pairs_in_orders", reports.product_pairs_in_orders, gold_sql.PRODUCT_PAIRS_IN_ORDERS_SQL),
    ("open_order_backlog", reports.open_order_backlog, gold_sql.OPEN_ORDER_BACKLOG_SQL),
    ("revenue_reconciliation", quality.revenue_reconciliation, quality_sql.REVENUE_RECONCILIATION_SQL),
    ("gender_conflicts", quality.gender_conflicts, quality_sql.GENDER_CONFLICTS_SQL),
    ("customer_key_conflicts", quality.customer_key_conflicts, quality_sql.CUSTOMER_KEY_CONFLICTS_SQL),
    ("orphan_sales", quality.orphan_sales, quality_sql.ORPHAN_SALES_SQL),
    ("duplicate_erp_matches", quality.duplicate_erp_matches, quality_sql.DUPLICATE_ERP_MATCHES_SQL),
    ("product_version_anomalies", quality.product_version_anomalies, quality_sql.PRODUCT_VERSION_ANOMALIES_SQL),
    ("unmatched_erp_ids", quality.unmatched_erp_ids, quality_sql.UNMATCHED_ERP_IDS_SQL),
    ("layer_row_reconciliation", quality.layer_row_reconciliation, quality_sql.LAYER_ROW_RECONCILIATION_SQL),
    ("column_profile", quality.column_profile, quality_sql.COLUMN_PROFILE_SQL),
    ("customer_history_ranges", history.customer_history_ranges, quality_sql.CUSTOMER_HISTORY_RANGES_SQL),
    ("product_cost_history", history.product_cost_history, quality_sql.PRODUCT_COST_HISTORY_SQL),
    ("sales_at_product_version", history.sales_at_product_version, quality_sql.SALES_AT_PRODUCT_VERSION_SQL),
]

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    df = job(spark, path)
    con = duck_warehouse(spark, folder)
    want = rows_of_duck(con, sql)
    expected_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == expected_cols
    assert_same_rows(rows_of_spark(df), want, f"{name}@{folder}")
