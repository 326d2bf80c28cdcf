"""Declared schemas of the six source extracts and their layers.

Bronze tables keep the source columns with declared types.  Silver tables keep
the same names, turn raw dates into DATE, add ``cat_id`` to products and end
with the load timestamp ``dwh_created_date``.  Gold objects are the two
dimensions and the sales fact.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Bronze: the source extracts in file column order.
BRONZE_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"),
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Load order of the bronze manifest.
SOURCE_TABLES: tuple[str, ...] = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_loc_a101", "erp_cust_az12", "erp_px_cat_g1v2",
)

SILVER_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_created_date TIMESTAMP_NTZ"),
    "crm_prd_info": (
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_created_date TIMESTAMP_NTZ"),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_created_date TIMESTAMP_NTZ"),
    "erp_loc_a101": "cid STRING, cntry STRING, dwh_created_date TIMESTAMP_NTZ",
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING, dwh_created_date TIMESTAMP_NTZ",
    "erp_px_cat_g1v2": (
        "id STRING, cat STRING, subcat STRING, maintenance STRING, "
        "dwh_created_date TIMESTAMP_NTZ"),
}

# Longest text a source column may hold.
MAX_TEXT_LENGTH = 50


def schema(ddl: str) -> StructType:
    """StructType from a DDL column list."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in schema(ddl).fields]
