"""Source exploration: column profiles and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.schemas import SOURCE_TABLES
from salesmart.sources import read_source
from salesmart.sources.tables import source_path


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Row count, and per column its position, type and non-NULL count.

    One aggregate pass over the table (``count(c)`` per column), reshaped into
    one row per column.
    """
    cols = df.columns
    types = dict(df.dtypes)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    long = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.lit(i + 1).alias("position"),
                                     F.lit(types[c]).alias("data_type"),
                                     F.col(f"_nn{i}").alias("non_null_count"))
                            for i, c in enumerate(cols)])).alias("_c"))
    return long.select(F.lit(table).alias("table_name"), "_c.column_name", "_c.position",
                       "_c.data_type", F.col("_rows").alias("row_count"), "_c.non_null_count")


def source_profile(spark: SparkSession, source_dir: str,
                   tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Profile of every source table as it is stored, one row per column."""
    out = None
    for t in tables:
        part = profile_table(spark.read.parquet(source_path(source_dir, t)), t)
        out = part if out is None else out.unionByName(part)
    return out


def preview(df: DataFrame, order: Sequence, n: int = 5, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in a stated total order, numbered 1..n.

    ``orderBy(...).limit(n)`` keeps a top-n per partition and merges them, so
    no task ever sorts the table.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def sales_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """First order lines of the sales extract, ordered by every column (NULLs last)."""
    sales = read_source(spark, source_dir, "crm_sales_details")
    return preview(sales, [F.asc_nulls_last(c) for c in sales.columns], n)


SOURCE_PROFILE_SQL = """
WITH t AS (
  SELECT 'crm_cust_info' AS table_name, count(*) AS row_count,
         [count(cst_id), count(cst_key), count(cst_firstname), count(cst_lastname),
          count(cst_marital_status), count(cst_gndr), count(cst_create_date)] AS nn,
         ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status',
          'cst_gndr', 'cst_create_date'] AS names,
         ['bigint', 'string', 'string', 'string', 'string', 'string', 'date'] AS types
  FROM crm_cust_info
  UNION ALL
  SELECT 'crm_prd_info', count(*),
         [count(prd_id), count(prd_key), count(prd_nm), count(prd_cost), count(prd_line),
          count(prd_start_dt), count(prd_end_dt)],
         ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'],
         ['bigint', 'string', 'string', 'int', 'string', 'timestamp_ntz', 'timestamp_ntz']
  FROM crm_prd_info
  UNION ALL
  SELECT 'crm_sales_details', count(*),
         [count(sls_ord_num), count(sls_prd_key), count(sls_cust_id), count(sls_order_dt),
          count(sls_ship_dt), count(sls_due_dt), count(sls_sales), count(sls_quantity),
          count(sls_price)],
         ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
          'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price'],
         ['string', 'string', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']
  FROM crm_sales_details
  UNION ALL
  SELECT 'erp_loc_a101', count(*), [count(cid), count(cntry)], ['cid', 'cntry'],
         ['string', 'string'] FROM erp_loc_a101
  UNION ALL
  SELECT 'erp_cust_az12', count(*), [count(cid), count(bdate), count(gen)],
         ['cid', 'bdate', 'gen'], ['string', 'date', 'string'] FROM erp_cust_az12
  UNION ALL
  SELECT 'erp_px_cat_g1v2', count(*), [count(id), count(cat), count(subcat), count(maintenance)],
         ['id', 'cat', 'subcat', 'maintenance'], ['string', 'string', 'string', 'string']
  FROM erp_px_cat_g1v2
)
SELECT table_name, names[i] AS column_name, CAST(i AS INTEGER) AS position,
       types[i] AS data_type, row_count, nn[i] AS non_null_count
FROM t, range(1, len(names) + 1) r(i)
"""

SALES_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sls_ord_num, sls_prd_key, sls_cust_id NULLS LAST,
         sls_order_dt NULLS LAST, sls_ship_dt NULLS LAST, sls_due_dt NULLS LAST,
         sls_sales NULLS LAST, sls_quantity NULLS LAST, sls_price NULLS LAST) AS INTEGER) AS rank, *
FROM crm_sales_details
ORDER BY rank LIMIT 5
"""
