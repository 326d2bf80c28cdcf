"""Silver layer: one cleaning transform per source table.

Each ``clean_*`` function maps a bronze DataFrame to its silver DataFrame in
a single projection (every rule reads raw columns), stamped with the run's
load timestamp.  Only customers (latest record per id) and products (version
end dates) need a shuffle; the other four are map-only and scale with the
scan.  The ``silver_*`` jobs read the source tables from a folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import functions as R
from salesmart.operators import latest_per_key, next_start_end
from salesmart.params import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from salesmart.sources import read_source


def audit_stamp(load_ts: _dt.datetime):
    """The load-timestamp column every silver row carries (one value per run)."""
    return F.lit(load_ts).cast("timestamp_ntz").alias("dwh_created_date")


def clean_customers(cust: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Latest CRM record per non-NULL customer id, names trimmed, codes decoded.

    A NULL create date ranks as the newest; ties on the date are broken by the
    remaining columns (ascending, NULLs last) so reruns keep the same record.
    """
    latest = latest_per_key(cust, "cst_id", "cst_create_date",
                            ties=["cst_key", "cst_firstname", "cst_lastname",
                                  "cst_marital_status", "cst_gndr"])
    return clean_customer_rows(latest, load_ts)


def clean_customer_rows(cust: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                        keep: Sequence[str] = ()) -> DataFrame:
    """The per-row customer rules (names trimmed, codes decoded), without dedup.

    Columns named by ``keep`` come first, unchanged.
    """
    return cust.select(
        *keep,
        "cst_id",
        "cst_key",
        R.trim_spaces("cst_firstname").alias("cst_firstname"),
        R.trim_spaces("cst_lastname").alias("cst_lastname"),
        R.marital_status("cst_marital_status").alias("cst_marital_status"),
        R.gender_code("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        audit_stamp(load_ts),
    )


def clean_products(prd: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Split keys, default cost, decode the line and derive version end dates.

    Versions are the rows sharing the raw (unsplit) key, ordered by start with
    NULLs last and then by ``prd_id``; the source end date is not trusted.
    """
    return prd.select(
        "prd_id",
        R.category_id("prd_key").alias("cat_id"),
        R.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        R.product_line_name("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        next_start_end("prd_key", "prd_start_dt", ties=["prd_id"]).alias("prd_end_dt"),
        audit_stamp(load_ts),
    )


def clean_sales(sales: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                corrected: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the integer dates and repair sales amount and price.

    Columns named by ``keep`` come first, unchanged.

    ``corrected=False`` keeps the compatible rule (a valid line's amount
    falls back to its unit price); ``corrected=True`` rebuilds the amount as
    quantity times the repaired price.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    amount = R.corrected_sales(s, q, p) if corrected else R.repaired_sales(s, q, p)
    return sales.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        R.int_date("sls_order_dt").alias("sls_order_dt"),
        R.int_date("sls_ship_dt").alias("sls_ship_dt"),
        R.int_date("sls_due_dt").alias("sls_due_dt"),
        amount.alias("sls_sales"),
        "sls_quantity",
        R.repaired_price(s, q, p).alias("sls_price"),
        audit_stamp(load_ts),
    )


def clean_demographics(demo: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                       load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Strip the ``NAS`` id prefix, null future birth dates, decode gender words."""
    return demo.select(
        R.strip_prefix("cid", "NAS").alias("cid"),
        F.when(F.col("bdate") > F.lit(as_of), F.lit(None).cast("date"))
        .otherwise(F.col("bdate")).alias("bdate"),
        R.gender_synonym("gen").alias("gen"),
        audit_stamp(load_ts),
    )


def clean_locations(loc: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Remove every hyphen from the id and standardise the country."""
    return loc.select(
        R.remove_all("cid", "-").alias("cid"),
        R.country_name("cntry").alias("cntry"),
        audit_stamp(load_ts),
    )


def clean_categories(cat: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The category lookup unchanged, stamped."""
    return cat.select("id", "cat", "subcat", "maintenance", audit_stamp(load_ts))


# Silver table name -> (source table, cleaning function taking (df, as_of, load_ts)).
SILVER_STEPS = {
    "crm_cust_info": ("crm_cust_info", lambda df, as_of, ts: clean_customers(df, ts)),
    "crm_prd_info": ("crm_prd_info", lambda df, as_of, ts: clean_products(df, ts)),
    "crm_sales_details": ("crm_sales_details", lambda df, as_of, ts: clean_sales(df, ts)),
    "erp_cust_az12": ("erp_cust_az12", lambda df, as_of, ts: clean_demographics(df, as_of, ts)),
    "erp_loc_a101": ("erp_loc_a101", lambda df, as_of, ts: clean_locations(df, ts)),
    "erp_px_cat_g1v2": ("erp_px_cat_g1v2", lambda df, as_of, ts: clean_categories(df, ts)),
}


# Jobs over a folder of source tables -------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str,
                     load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_customers(read_source(spark, source_dir, "crm_cust_info"), load_ts)


def silver_products(spark: SparkSession, source_dir: str,
                    load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_products(read_source(spark, source_dir, "crm_prd_info"), load_ts)


def silver_sales(spark: SparkSession, source_dir: str,
                 load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_sales(read_source(spark, source_dir, "crm_sales_details"), load_ts)


def silver_sales_corrected(spark: SparkSession, source_dir: str,
                           load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_sales(read_source(spark, source_dir, "crm_sales_details"), load_ts,
                       corrected=True)


def silver_demographics(spark: SparkSession, source_dir: str,
                        as_of: _dt.date = DEFAULT_AS_OF,
                        load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_demographics(read_source(spark, source_dir, "erp_cust_az12"), as_of, load_ts)


def silver_locations(spark: SparkSession, source_dir: str,
                     load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_locations(read_source(spark, source_dir, "erp_loc_a101"), load_ts)


def silver_categories(spark: SparkSession, source_dir: str,
                      load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    return clean_categories(read_source(spark, source_dir, "erp_px_cat_g1v2"), load_ts)
