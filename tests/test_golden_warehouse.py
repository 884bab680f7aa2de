"""A hand-built mini warehouse run from bronze to gold, with every expected row written out.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from layerhouse.plans.gold import DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, build_gold, fact_sales
from layerhouse.plans.silver import build_silver
from layerhouse.sources.tables import BRONZE_SCHEMAS, Bronze

D = dt.date


def _bronze(spark):
    tables = {
        "crm_cust_info": [
            (1, "AW01", "Ada", "Kaya", "S", "F", D(2024, 1, 1)),
            (1, "AW01", "Ada", "Kaya", "M", " f", D(2024, 2, 1)),
            (2, "AW02", "Bo", "Lin", "M", "F", D(2024, 3, 1)),
            (2, "AW02", " Bo ", "Lin ", " s", None, None),
            (3, "AW03", "Cy", "Oz", "x", "", D(2024, 1, 5)),
            (None, "AW04", "No", "Id", "S", "M", D(2024, 1, 6)),
        ],
        "crm_prd_info": [
            (10, "BI-RB-R-100", "Racer", 110, "R", D(2020, 1, 1), D(2019, 1, 1)),
            (11, "BI-RB-R-100", "Racer", 120, "r ", D(2021, 1, 1), None),
            (12, "AC-ZZ-T-200", "Pannier", None, "t", D(2020, 6, 1), D(2020, 7, 1)),
        ],
        "crm_prd_sales_details": [
            ("SO1", "R-100", 1, 20240110, 20240117, 20240122, None, 2, 150),
            ("SO2", "T-200", 2, 0, 5489, None, 100, 3, None),
            ("SO3", "X-999", 9, 20240201, 20240208, 20240213, 50, 5, 0),
        ],
        "erp_cust_az12": [("NASAW01", D(1990, 5, 1), "Male"), ("AW02", D(2025, 1, 1), " male ")],
        "erp_loc_a101": [("AW-01", "DE"), ("AW-02", "  ")],
        "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road Bikes", "Yes")],
    }
    return Bronze.from_tables({n: spark.createDataFrame(rows, BRONZE_SCHEMAS[n]) for n, rows in tables.items()})


def test_golden_mini_warehouse(spark):
    silver = build_silver(_bronze(spark), as_of=D(2025, 1, 1))
    gold = build_gold(silver)

    customers = sorted(tuple(r) for r in gold.dim_customers.df.select(*DIM_CUSTOMER_COLUMNS).collect())
    assert customers == [
        (1, 1, "AW01", "Ada", "Kaya", "Germany", "Married", "Female", D(1990, 5, 1), D(2024, 2, 1)),
        (2, 2, "AW02", "Bo", "Lin", "n/a", "Single", "Male", None, None),
        (3, 3, "AW03", "Cy", "Oz", None, "n/a", "n/a", None, D(2024, 1, 5)),
    ]
    products = sorted(tuple(r) for r in gold.dim_products.df.select(*DIM_PRODUCT_COLUMNS).collect())
    assert products == [
        (1, 12, "T-200", "Pannier", "AC_ZZ", None, None, None, 0, "Toruing", D(2020, 6, 1)),
        (2, 11, "R-100", "Racer", "BI_RB", "Bikes", "Road Bikes", "Yes", 120, "Road", D(2021, 1, 1)),
    ]
    facts = sorted(tuple(r) for r in fact_sales(gold).collect())
    assert facts == [
        ("SO1", 2, 1, D(2024, 1, 10), D(2024, 1, 17), D(2024, 1, 22), 300, 2, 150),
        ("SO2", 1, 2, None, None, None, 100, 3, 33),
        ("SO3", None, None, D(2024, 2, 1), D(2024, 2, 8), D(2024, 2, 13), 0, 5, 10),
    ]
    ends = {r.prd_id: r.prd_end_dt for r in silver.products.collect()}
    assert ends == {10: D(2020, 12, 31), 11: None, 12: None}
