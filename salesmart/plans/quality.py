"""Data-quality checks and mapping audits.

Each check is a job returning the offending rows (an empty result means the
check passed).  Checks aggregate before they join, so their shuffles carry
distinct keys rather than raw rows, and the scorecard runs them all and keeps
every check's findings for inspection.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import functions as R
from salesmart.operators import group_count, keys_not_in, repeated_keys, repeated_rows
from salesmart.params import DEFAULT_AS_OF, MIN_BIRTH_DATE
from salesmart.plans import gold as G
from salesmart.plans import silver as S
from salesmart.sources import read_source


def _src(spark, source_dir, table):
    return read_source(spark, source_dir, table)


def _long_values(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value) for each listed column of each row."""
    return (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], list(cols), "column_name", "value")
            .select(F.lit(table).alias("table_name"), "column_name", "value"))


# Key checks ---------------------------------------------------------------------------

def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL business keys in the customer and product extracts and in the
    cleaned customers (the last must be empty after a clean load)."""
    cust = _src(spark, source_dir, "crm_cust_info")
    prd = _src(spark, source_dir, "crm_prd_info")
    checks = [("bronze.crm_cust_info", cust, "cst_id"),
              ("bronze.crm_prd_info", prd, "prd_id"),
              ("silver.crm_cust_info", S.clean_customers(cust), "cst_id")]
    out = None
    for name, df, key in checks:
        part = repeated_keys(df.select(key), key).select(
            F.lit(name).alias("checked"), F.col(key).cast("bigint").alias("key_value"),
            "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once as identical rows, with their copy count."""
    return repeated_rows(_src(spark, source_dir, "crm_sales_details"), "copies")


def customer_version_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids with several CRM records (or a NULL id): how many, and whether the
    latest-record pick is ambiguous.

    Three combining aggregates and no window: whole rows, then (id, date), then
    id, so even an id holding a large share of the rows is reduced map-side.
    """
    cust = _src(spark, source_dir, "crm_cust_info")
    whole = cust.groupBy(*cust.columns).agg(F.count(F.lit(1)).alias("_n"))
    by_date = whole.groupBy("cst_id", "cst_create_date").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    rank = F.struct(F.col("cst_create_date").isNull(), F.col("cst_create_date"))
    per_id = by_date.groupBy("cst_id").agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_distinct").alias("distinct_rows"),
        F.sum(F.when(F.col("cst_create_date").isNull(), F.col("_rows")).otherwise(0))
        .alias("null_date_rows"),
        F.max_by(F.col("cst_create_date"), rank).alias("latest_date"),
        F.max_by(F.col("_rows"), rank).alias("tied_latest"),
        F.max_by(F.col("_distinct") > 1, rank).alias("ambiguous"),
    )
    return (per_id.where((F.col("row_count") > 1) | F.col("cst_id").isNull())
            .select("cst_id", F.col("row_count").cast("bigint").alias("row_count"),
                    "distinct_rows", F.col("null_date_rows").cast("bigint").alias("null_date_rows"),
                    "latest_date", F.col("tied_latest").cast("bigint").alias("tied_latest"),
                    "ambiguous"))


def product_version_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys with several versions: counts, start ties, contradictory source
    end dates and how many versions the derived ranges leave open.

    With versions ordered by start (NULLs last), the derived end is open for the
    last dated version and for every undated one, so the open count follows
    from the counts without a window.
    """
    prd = _src(spark, source_dir, "crm_prd_info")
    by_start = prd.groupBy("prd_key", "prd_start_dt").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("_end_before"))
    per_key = by_start.groupBy("prd_key").agg(
        F.sum("_n").alias("versions"),
        F.min(F.col("prd_start_dt").cast("date")).alias("first_start"),
        F.max(F.col("prd_start_dt").cast("date")).alias("last_start"),
        F.sum(F.when(F.col("prd_start_dt").isNull(), F.col("_n")).otherwise(0)).alias("null_starts"),
        F.sum(F.when(F.col("prd_start_dt").isNotNull() & (F.col("_n") > 1), F.col("_n"))
              .otherwise(0)).alias("tied_starts"),
        F.sum("_end_before").alias("end_before_start"),
        F.count_if(F.col("prd_start_dt").isNotNull()).alias("_dated_groups"),
    )
    return (per_key.where(F.col("versions") > 1)
            .select("prd_key",
                    F.col("versions").cast("bigint").alias("versions"),
                    "first_start", "last_start",
                    F.col("null_starts").cast("bigint").alias("null_starts"),
                    F.col("tied_starts").cast("bigint").alias("tied_starts"),
                    F.col("end_before_start").cast("bigint").alias("end_before_start"),
                    (F.col("null_starts") + F.when(F.col("_dated_groups") > 0, 1).otherwise(0))
                    .cast("bigint").alias("current_rows")))


def customer_drilldown(spark: SparkSession, source_dir: str,
                       ids: Sequence[int] = (10000, 20000, 20001, 20002)) -> DataFrame:
    """Every raw CRM record of the given customer ids, flagged when it is the newest.

    The id filter is pushed into the scan; a NULL create date counts as newest
    and all tied rows are flagged.
    """
    cust = _src(spark, source_dir, "crm_cust_info").where(F.col("cst_id").isin(list(ids)))
    from salesmart.operators import flag_newest
    return flag_newest(cust, "cst_id", "cst_create_date", "newest")


# Value checks -------------------------------------------------------------------------

WHITESPACE_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def whitespace_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values with leading or trailing spaces (U+0020 only), counted per value."""
    out = None
    for table, cols in WHITESPACE_COLUMNS.items():
        part = (_long_values(_src(spark, source_dir, table), table, cols)
                .where(R.has_outer_spaces("value"))
                .groupBy("table_name", "column_name", "value")
                .agg(F.count(F.lit(1)).alias("row_count")))
        out = part if out is None else out.unionByName(part)
    return out


def negative_cost_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose cost is negative or missing (zero passes)."""
    return (_src(spark, source_dir, "crm_prd_info")
            .where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull())
            .select("prd_id", "prd_key", "prd_cost"))


SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def invalid_int_dates(spark: SparkSession, source_dir: str,
                      as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Integer sales dates that are not plausible ``yyyymmdd`` values, counted per value
    (0 shown as NULL)."""
    sales = _src(spark, source_dir, "crm_sales_details").select(*SALES_DATE_COLUMNS)
    long = sales.unpivot([], SALES_DATE_COLUMNS, "column_name", "value")
    return (long.where(R.int_date_fails("value", as_of))
            .groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("shown_value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def late_order_date() -> Column:
    """Whether a line's raw order date is later than its raw ship or due date."""
    return (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))


def date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose raw order date is later than their raw ship or due date."""
    return _src(spark, source_dir, "crm_sales_details").where(late_order_date())


def inconsistent_amounts() -> Column:
    """Whether sales, quantity and price are not all positive or do not agree."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p)


def sales_consistency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples beside their repairs."""
    triples = (_src(spark, source_dir, "crm_sales_details").where(inconsistent_amounts())
               .select(F.col("sls_sales").alias("old_sales"), F.col("sls_quantity").alias("quantity"),
                       F.col("sls_price").alias("old_price")).distinct())
    return triples.select(
        "old_sales", "quantity", "old_price",
        R.repaired_sales("old_sales", "quantity", "old_price").alias("new_sales"),
        R.repaired_price("old_sales", "quantity", "old_price").alias("new_price"))


def birthdate_range_report(spark: SparkSession, source_dir: str,
                           as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP birth dates before the plausible minimum or after ``as_of``, per date."""
    b = F.col("bdate")
    side = (F.when(b < F.lit(MIN_BIRTH_DATE), F.lit("too_old"))
            .when(b > F.lit(as_of), F.lit("future")))
    return (_src(spark, source_dir, "erp_cust_az12").select("bdate", side.alias("side"))
            .where(F.col("side").isNotNull())
            .groupBy("bdate", "side").agg(F.count(F.lit(1)).alias("row_count")))


# Relationship checks ------------------------------------------------------------------

def current_version_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with more than one current row after the category join."""
    m = G.silver_model(spark, source_dir)
    rows = G.product_rows(m.products, m.categories, current_only=True)
    return group_count(rows, ["product_number"], F.col("row_count") > 1).select(
        F.col("product_number").alias("prd_key"), "row_count")


def category_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids derived from product keys that the lookup lacks, with product and
    version counts."""
    prd = _src(spark, source_dir, "crm_prd_info").select(
        R.category_id("prd_key").alias("cat_id"), R.product_number("prd_key").alias("number"))
    per_id = prd.groupBy("cat_id").agg(F.count_distinct("number").alias("products"),
                                       F.count(F.lit(1)).alias("versions"))
    cats = _src(spark, source_dir, "erp_px_cat_g1v2").select(F.col("id"))
    return per_id.join(cats.distinct(), F.col("cat_id") == F.col("id"), "left_anti")


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose product or customer has no dimension row, per dimension and key.

    Every silver product row is a product-dimension row and the customer
    dimension holds exactly the non-NULL customer ids of the CRM extract, so
    the business keys are checked against those key sets directly.  Lines are
    counted per key first; only distinct keys meet the anti joins.
    """
    m = G.silver_model(spark, source_dir)
    by_product = m.sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("line_count"))
    by_customer = m.sales.groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("line_count"))
    products = m.products.select(F.col("prd_key").alias("_k")).distinct()
    customers = (_src(spark, source_dir, "crm_cust_info").where(F.col("cst_id").isNotNull())
                 .select(F.col("cst_id").alias("_k")).distinct())
    p = (by_product.join(products, F.col("sls_prd_key") == F.col("_k"), "left_anti")
         .select(F.lit("products").alias("dimension"),
                 F.col("sls_prd_key").alias("business_key"), "line_count"))
    c = (by_customer.join(customers, F.col("sls_cust_id") == F.col("_k"), "left_anti")
         .select(F.lit("customers").alias("dimension"),
                 F.col("sls_cust_id").cast("string").alias("business_key"), "line_count"))
    return p.unionByName(c)


def erp_customers_not_in_crm(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic ids (after removing ``NAS``) that are ``NOT IN`` the CRM numbers."""
    erp = (_src(spark, source_dir, "erp_cust_az12")
           .select(R.strip_prefix("cid", "NAS").alias("cid"))
           .groupBy("cid").agg(F.count(F.lit(1)).alias("row_count")))
    crm = S.clean_customers(_src(spark, source_dir, "crm_cust_info")).select("cst_key")
    return keys_not_in(erp, "cid", crm, "cst_key")


def dimension_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business ids on more than one row of the customer or product dimension."""
    m = G.silver_model(spark, source_dir)
    cust = group_count(G.customer_rows(m.customers, m.demographics, m.locations),
                       ["customer_id"], F.col("row_count") > 1)
    prod = group_count(G.product_rows(m.products, m.categories), ["product_id"],
                       F.col("row_count") > 1)
    return (cust.select(F.lit("customers").alias("dimension"),
                        F.col("customer_id").alias("business_id"), "row_count")
            .unionByName(prod.select(F.lit("products").alias("dimension"),
                                     F.col("product_id").alias("business_id"), "row_count")))


def customer_key_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each CRM (id, number) pair with its matching ERP demographic and location counts."""
    pairs = (_src(spark, source_dir, "crm_cust_info").where(F.col("cst_id").isNotNull())
             .select("cst_id", "cst_key").distinct())
    demo = (_src(spark, source_dir, "erp_cust_az12")
            .groupBy(R.strip_prefix("cid", "NAS").alias("_d"))
            .agg(F.count(F.lit(1)).alias("demographic_matches")))
    loc = (_src(spark, source_dir, "erp_loc_a101")
           .groupBy(R.remove_all("cid", "-").alias("_l"))
           .agg(F.count(F.lit(1)).alias("location_matches")))
    j = (pairs.join(demo, F.col("cst_key") == F.col("_d"), "left")
         .join(loc, F.col("cst_key") == F.col("_l"), "left"))
    d = F.coalesce(F.col("demographic_matches"), F.lit(0))
    lo = F.coalesce(F.col("location_matches"), F.lit(0))
    status = (F.when((d > 0) & (lo > 0), "both").when(d > 0, "demographics_only")
              .when(lo > 0, "location_only").otherwise("none"))
    return j.select("cst_id", "cst_key", d.alias("demographic_matches"),
                    lo.alias("location_matches"), status.alias("status"))


# Mapping audits -----------------------------------------------------------------------

def _mapping(df: DataFrame, col: str, rule) -> DataFrame:
    return (df.groupBy(F.col(col).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("raw_value", rule("raw_value").alias("clean_value"), "row_count"))


def gender_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw gender values of both systems beside their standard value."""
    erp = _mapping(_src(spark, source_dir, "erp_cust_az12"), "gen", R.gender_synonym)
    crm = _mapping(_src(spark, source_dir, "crm_cust_info"), "cst_gndr", R.gender_code)
    cols = ["raw_value", "clean_value", "row_count"]
    return (erp.select(F.lit("erp").alias("source"), *cols)
            .unionByName(crm.select(F.lit("crm").alias("source"), *cols)))


def country_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw country values beside their standardised value."""
    return _mapping(_src(spark, source_dir, "erp_loc_a101"), "cntry", R.country_name)


def gender_precedence_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resulting gender) combinations."""
    m = G.silver_model(spark, source_dir)
    d = m.demographics.select(F.col("cid"), F.col("gen").alias("erp_gender"))
    j = m.customers.join(d, F.col("cst_key") == F.col("cid"), "left")
    return j.select(F.col("cst_gndr").alias("crm_gender"), "erp_gender",
                    G.preferred_gender(F.col("cst_gndr"), F.col("erp_gender"))
                    .alias("new_gender")).distinct()


CODED_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def code_value_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw value of the coded columns (exact text, NULL included), counted."""
    out = None
    for table, cols in CODED_COLUMNS.items():
        part = (_long_values(_src(spark, source_dir, table), table, cols)
                .groupBy("table_name", "column_name", "value")
                .agg(F.count(F.lit(1)).alias("row_count")))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) over the source tables and the silver and gold jobs' results ---------------------------------------------------------------

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT 'bronze.crm_cust_info' AS checked, cst_id AS key_value, count(*) AS row_count
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'bronze.crm_prd_info', prd_id, count(*) FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL
SELECT 'silver.crm_cust_info', cst_id, count(*) FROM silver_customers s
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

REPEATED_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""

CUSTOMER_VERSION_REPORT_SQL = """
WITH g AS (
  SELECT cst_id, count(*) AS row_count,
         count(*) FILTER (WHERE cst_create_date IS NULL) AS null_date_rows,
         CASE WHEN count(*) FILTER (WHERE cst_create_date IS NULL) > 0 THEN NULL
              ELSE max(cst_create_date) END AS latest_date
  FROM crm_cust_info GROUP BY cst_id
  HAVING count(*) > 1 OR cst_id IS NULL
), d AS (
  SELECT DISTINCT * FROM crm_cust_info
)
SELECT g.cst_id, g.row_count,
       (SELECT count(*) FROM d WHERE d.cst_id IS NOT DISTINCT FROM g.cst_id) AS distinct_rows,
       g.null_date_rows, g.latest_date,
       (SELECT count(*) FROM crm_cust_info c WHERE c.cst_id IS NOT DISTINCT FROM g.cst_id
          AND c.cst_create_date IS NOT DISTINCT FROM g.latest_date) AS tied_latest,
       (SELECT count(*) FROM d WHERE d.cst_id IS NOT DISTINCT FROM g.cst_id
          AND d.cst_create_date IS NOT DISTINCT FROM g.latest_date) > 1 AS ambiguous
FROM g
"""

PRODUCT_VERSION_REPORT_SQL = f"""
WITH p AS (
  SELECT *, count(*) OVER (PARTITION BY prd_key, prd_start_dt) AS same_start
  FROM crm_prd_info
), ends AS (
  SELECT prd_key AS raw_key, prd_end_dt AS derived_end FROM (
    SELECT prd_key, lead(prd_start_dt) OVER (PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS LAST, prd_id) AS prd_end_dt FROM crm_prd_info)
)
SELECT prd_key, count(*) AS versions,
       min(CAST(prd_start_dt AS DATE)) AS first_start,
       max(CAST(prd_start_dt AS DATE)) AS last_start,
       count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_starts,
       count(*) FILTER (WHERE prd_start_dt IS NOT NULL AND same_start > 1) AS tied_starts,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS end_before_start,
       (SELECT count(*) FROM ends WHERE raw_key = p.prd_key AND derived_end IS NULL)
         AS current_rows
FROM p GROUP BY prd_key HAVING count(*) > 1
"""

CUSTOMER_DRILLDOWN_SQL = """
SELECT c.*,
       CASE WHEN bool_or(cst_create_date IS NULL) OVER (PARTITION BY cst_id)
            THEN cst_create_date IS NULL
            ELSE coalesce(cst_create_date = max(cst_create_date) OVER (PARTITION BY cst_id), false)
       END AS newest
FROM crm_cust_info c WHERE cst_id IN (10000, 20000, 20001, 20002)
"""

WHITESPACE_REPORT_SQL = """
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT table_name, column_name, value, count(*) AS row_count
FROM v WHERE value <> trim(value, ' ') GROUP BY ALL
"""

NEGATIVE_COST_REPORT_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
"""

INVALID_INT_DATES_SQL = """
WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT column_name, nullif(value, 0) AS shown_value, count(*) AS row_count
FROM v WHERE value <= 0 OR length(CAST(value AS VARCHAR)) <> 8 OR value > 20260101
GROUP BY ALL
"""

DATE_ORDER_VIOLATIONS_SQL = """
SELECT * FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""


BIRTHDATE_RANGE_REPORT_SQL = """
SELECT bdate, CASE WHEN bdate < DATE '1924-01-01' THEN 'too_old' ELSE 'future' END AS side,
       count(*) AS row_count
FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
GROUP BY ALL
"""


CATEGORY_LOOKUP_MISSES_SQL = """
SELECT replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       count(DISTINCT substr(prd_key, 7)) AS products, count(*) AS versions
FROM crm_prd_info
WHERE replace(substr(prd_key, 1, 5), '-', '_') NOT IN (SELECT id FROM erp_px_cat_g1v2)
GROUP BY 1
"""

ORPHAN_FACT_ROWS_SQL = f"""
SELECT 'products' AS dimension, sls_prd_key AS business_key, count(*) AS line_count
FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key)
GROUP BY 2
UNION ALL
SELECT 'customers', CAST(sls_cust_id AS VARCHAR), count(*)
FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
GROUP BY 2
"""

DIMENSION_GRAIN_CHECK_SQL = f"""
SELECT 'customers' AS dimension, customer_id AS business_id, count(*) AS row_count
FROM dim_customers c GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'products', product_id, count(*) FROM dim_products p GROUP BY 2 HAVING count(*) > 1
"""

CUSTOMER_KEY_CROSSWALK_SQL = """
WITH pairs AS (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL),
m AS (
  SELECT p.cst_id, p.cst_key,
    (SELECT count(*) FROM erp_cust_az12 d
      WHERE (CASE WHEN d.cid LIKE 'NAS%' THEN substr(d.cid, 4) ELSE d.cid END) = p.cst_key)
      AS demographic_matches,
    (SELECT count(*) FROM erp_loc_a101 l WHERE replace(l.cid, '-', '') = p.cst_key)
      AS location_matches
  FROM pairs p
)
SELECT *, CASE WHEN demographic_matches > 0 AND location_matches > 0 THEN 'both'
               WHEN demographic_matches > 0 THEN 'demographics_only'
               WHEN location_matches > 0 THEN 'location_only' ELSE 'none' END AS status
FROM m
"""


CODE_VALUE_INVENTORY_SQL = """
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
         cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT table_name, column_name, value, count(*) AS row_count FROM v GROUP BY ALL
"""


# Scorecard ----------------------------------------------------------------------------

SCORECARD_CHECKS = {
    "duplicate_key_report": duplicate_key_report,
    "whitespace_report": whitespace_report,
    "negative_cost_report": negative_cost_report,
    "invalid_int_dates": invalid_int_dates,
    "date_order_violations": date_order_violations,
    "sales_consistency_report": sales_consistency_report,
    "birthdate_range_report": birthdate_range_report,
    "current_version_uniqueness": current_version_uniqueness,
    "orphan_fact_rows": orphan_fact_rows,
    "erp_customers_not_in_crm": erp_customers_not_in_crm,
    "repeated_sales_lines": repeated_sales_lines,
}


def quality_scorecard(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Run every check, keep each check's findings and report counts and pass/fail.

    Each check's rows are written to the warehouse's ``quality`` layer (so
    they can be inspected later) and counted on that write; the run is
    published in one commit.
    """
    from salesmart.plans.warehouse import Warehouse
    wh = warehouse or Warehouse.fresh(spark)
    frames = {name: check(spark, source_dir) for name, check in SCORECARD_CHECKS.items()}
    written = wh.write_runs("quality", frames)
    rows, entries = [], []
    for name in frames:
        location, n, _ = written[name]
        entries.append({"layer": "quality", "table_name": name, "location": location,
                        "rows": n})
        rows.append((name, n, n == 0))
    wh.commit(entries)
    return spark.createDataFrame(rows, "check_name STRING, findings BIGINT, passed BOOLEAN")
