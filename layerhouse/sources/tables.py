"""Bronze table definitions and readers.

The six bronze tables are typed copies of the CRM and ERP extracts. Ids are
BIGINT (the source's 32-bit ids widened), money and quantities INT, dates
DATE, and ``yyyymmdd`` order dates still raw INT.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRM_CUST_INFO = "crm_cust_info"
CRM_PRD_INFO = "crm_prd_info"
CRM_SALES = "crm_prd_sales_details"
ERP_CUST_AZ12 = "erp_cust_az12"
ERP_LOC_A101 = "erp_loc_a101"
ERP_PX_CAT_G1V2 = "erp_px_cat_g1v2"

BRONZE_TABLES = (CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2)

_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "DATE": T.DateType(), "TIMESTAMP": T.TimestampNTZType()}


def schema_of(columns: str) -> T.StructType:
    """A nullable schema from ``"name TYPE, name TYPE"`` using the warehouse's five types."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    CRM_CUST_INFO: schema_of(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    CRM_PRD_INFO: schema_of(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE"
    ),
    CRM_SALES: schema_of(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    ERP_CUST_AZ12: schema_of("cid STRING, bdate DATE, gen STRING"),
    ERP_LOC_A101: schema_of("cid STRING, cntry STRING"),
    ERP_PX_CAT_G1V2: schema_of("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

# Extract file (as delivered) -> bronze table it loads.
FEED_FILES: dict[str, str] = {
    "source_crm/cust_info.csv": CRM_CUST_INFO,
    "source_crm/prd_info.csv": CRM_PRD_INFO,
    "source_crm/sales_details.csv": CRM_SALES,
    "source_erp/CUST_AZ12.csv": ERP_CUST_AZ12,
    "source_erp/LOC_A101.csv": ERP_LOC_A101,
    "source_erp/PX_CAT_G1V2.csv": ERP_PX_CAT_G1V2,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_typed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a bronze table and conform it to its declared schema (by name, then cast)."""
    df = read_table(spark, folder, name)
    schema = BRONZE_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Bronze:
    """The six bronze tables of one load."""

    cust_info: DataFrame
    prd_info: DataFrame
    sales: DataFrame
    cust_az12: DataFrame
    loc_a101: DataFrame
    px_cat: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(BRONZE_TABLES, (self.cust_info, self.prd_info, self.sales,
                                        self.cust_az12, self.loc_a101, self.px_cat)))

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> "Bronze":
        return Bronze(*[tables[n] for n in BRONZE_TABLES])


def read_bronze(spark: SparkSession, folder: str) -> Bronze:
    """Read the six bronze tables from a folder of ``<table>.parquet`` files.

    The six file listings and schema reads are independent, so they run concurrently.
    """
    with ThreadPoolExecutor(max_workers=len(BRONZE_TABLES)) as pool:
        tables = list(pool.map(lambda n: read_typed(spark, folder, n), BRONZE_TABLES))
    return Bronze.from_tables(dict(zip(BRONZE_TABLES, tables)))
