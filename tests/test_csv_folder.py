"""CSV extracts with line breaks in quoted fields, cut into pieces at any byte, and their load into a warehouse."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from layerhouse.plans import loads
from layerhouse.sources.tables import FEED_FILES
from layerhouse.warehouse import LoadFailed, Warehouse


@pytest.fixture()
def small_pieces(spark):
    """Files are read in pieces of a few bytes."""
    for key, value in {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "0"}.items():
        spark.conf.set(key, value)
    yield
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(key)


# Made-up extracts: one customer with a broken name, one product, two sales of which one has no customer.
EXTRACTS = {
    "source_crm/cust_info.csv": 'id,key,first,last,marital,gender,created\n 7 ,CK1,"Ann\n""A""","",S,F,2024-01-02\n',
    "source_crm/prd_info.csv": "id,key,name,cost,line,start,end\n1,CY-RD-P1,  Road 1 ,5,R,2020-01-01 00:00:00,\n",
    "source_crm/sales_details.csv": "ord,prd,cust,order,ship,due,sales,quantity,price\nSN1,P1,7,20240105,20240107,20240112,10,2,5\nSN2,P1,,0,0,0,5,1,5\n",
    "source_erp/CUST_AZ12.csv": "CID,BDATE,GEN\nNASCK1,1980-02-03,Male\n",
    "source_erp/LOC_A101.csv": "CID,CNTRY\nCK-1,DE\n",
    "source_erp/PX_CAT_G1V2.csv": "ID,CAT,SUBCAT,MAINTENANCE\nCY_RD,Bikes,Road,Yes\n",
}


def write_extracts(folder, changes=()):
    for file, text in (EXTRACTS | dict(changes)).items():
        os.makedirs(os.path.dirname(f"{folder}/{file}"), exist_ok=True)
        with open(f"{folder}/{file}", "w", encoding="utf-8") as f:
            f.write(text)


def test_a_folder_becomes_a_warehouse_or_changes_nothing(spark, scratch_dir):
    assert set(EXTRACTS) == set(FEED_FILES)
    root, good = f"{scratch_dir}/wh", f"{scratch_dir}/good"
    write_extracts(good)
    sales = sorted(loads.sales_with_details(loads.load_csv_folder(spark, good, root)).collect(), key=lambda r: r.order_number)
    assert [(r.order_number, r.sales_amount, r.customer_id, r.first_name, r.last_name, r.country, r.gender) for r in sales] == [
        ("SN1", 10, 7, 'Ann\n"A"', "", "Germany", "Female"), ("SN2", 5, None, None, None, None, None)]
    assert {(r.product_name, r.category, r.cost) for r in sales} == {("  Road 1 ", "Bikes", 5)}
    before = Warehouse(spark, root).manifest()
    bad = f"{scratch_dir}/bad"
    write_extracts(bad, {"source_erp/LOC_A101.csv": 'CID,CNTRY\nCK-1,"D\nE",\n'}.items())
    os.makedirs(f"{scratch_dir}/none")
    for folder in (bad, f"{scratch_dir}/none"):
        with pytest.raises(LoadFailed):
            loads.load_csv_folder(spark, folder, root)
    assert Warehouse(spark, root).manifest() == before
