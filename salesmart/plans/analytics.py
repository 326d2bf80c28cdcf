"""Reporting queries over the cleaned sales and the star schema.

Every report aggregates the order lines first (map-side partial aggregation,
so a hot customer or product is combined before the shuffle) and only then
joins, ranks or windows the much smaller aggregated table.  Windows are
partitioned by a customer or category over aggregated rows, never over raw
lines, except where a window is over a handful of result rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import functions as R
from salesmart.operators import deal_by, lookup_join, top_n_per_group
from salesmart.params import DEFAULT_AS_OF
from salesmart.plans import gold as G
from salesmart.plans import silver as S
from salesmart.sources import read_source


def _corrected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.silver_sales_corrected(spark, source_dir)


def _dealt_lines(spark: SparkSession, source_dir: str, *keys: str) -> DataFrame:
    """Corrected lines dealt out by ``keys``, for groups about as many as the lines."""
    lines = _corrected_lines(spark, source_dir)
    return deal_by(lines, keys, lines.count())


def _star(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.sales_star(spark, source_dir)


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# Star-schema summaries ---------------------------------------------------------------

def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount, quantity and line count by customer country and product category,
    over the corrected fact with current product versions."""
    return (_star(spark, source_dir).groupBy("country", "category")
            .agg(F.sum("sales_amount").cast("bigint").alias("sales_amount"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("line_count")))


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected sales by order year, category, product line and country."""
    star = _star(spark, source_dir)
    return (star.groupBy(F.year("order_date").alias("order_year"), "category", "product_line",
                         "country")
            .agg(F.sum("sales_amount").cast("bigint").alias("sales_amount"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("order_number").alias("order_count")))


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected sales by the customer's age band on the order date."""
    star = _star(spark, source_dir)
    age = R.years_between_whole(F.col("birth_date"), F.col("order_date"))
    band = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit("65 and over"))
    return (star.groupBy(band.alias("age_band"))
            .agg(_sum0("sales_amount").alias("sales_amount"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("customer_id").alias("customer_count")))


def sales_by_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected sales by customer gender and marital status."""
    return (_star(spark, source_dir).groupBy("gender", "marital_status")
            .agg(_sum0("sales_amount").alias("sales_amount"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("customer_id").alias("customer_count")))


def product_line_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product line's share of the year's corrected sales."""
    per = (_star(spark, source_dir).where(F.col("order_date").isNotNull())
           .groupBy(F.year("order_date").alias("order_year"), "product_line")
           .agg(_sum0("sales_amount").alias("sales_amount")))
    total = F.sum("sales_amount").over(Window.partitionBy("order_year"))
    return per.select("order_year", "product_line", "sales_amount",
                      F.when(total == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("sales_amount") / total).alias("share"))


def yoy_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected sales per category and year with growth against the previous year."""
    per = (_star(spark, source_dir)
           .where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
           .groupBy("category", F.year("order_date").alias("order_year"))
           .agg(_sum0("sales_amount").alias("sales_amount")))
    prior = per.select(F.col("category").alias("_c"), (F.col("order_year") + 1).alias("_y"),
                       F.col("sales_amount").alias("prior_sales"))
    j = per.join(prior, (F.col("category") == F.col("_c")) & (F.col("order_year") == F.col("_y")),
                 "left")
    growth = F.when(F.col("prior_sales").isNull() | (F.col("prior_sales") == 0),
                    F.lit(None).cast("double")).otherwise(
        (F.col("sales_amount") - F.col("prior_sales")) / F.col("prior_sales"))
    return j.select("category", "order_year", "sales_amount", "prior_sales",
                    growth.alias("growth"))


def approx_sales_quantiles(spark: SparkSession, source_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line sales amount per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank
    error at most ``1/accuracy``), so no group is ever sorted whole.
    """
    star = _star(spark, source_dir).where(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (star.groupBy("category")
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
            .select("category", "line_count",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


# Line-level reports ------------------------------------------------------------------

def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly corrected sales, quantity, orders and customers with a running total."""
    lines = _corrected_lines(spark, source_dir)
    per = (lines.groupBy(R.month_start(F.col("sls_order_dt")).alias("month"))
           .agg(F.sum("sls_sales").cast("bigint").alias("sales_amount"),
                F.sum("sls_quantity").cast("bigint").alias("quantity"),
                F.count(F.lit(1)).alias("line_count"),
                F.count_distinct("sls_ord_num").alias("order_count"),
                F.count_distinct("sls_cust_id").alias("customer_count")))
    # One row per month: this window runs over a few hundred rows.
    running = F.sum(F.coalesce(F.col("sales_amount"), F.lit(0))).over(
        Window.orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, 0))
    return per.select("*", F.when(F.col("month").isNull(), F.lit(None))
                      .otherwise(running).cast("bigint").alias("running_sales"))


def daily_sales_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected sales per order date with a 7-day moving average.

    One row per order date with lines: sales_amount and quantity (sums, 0 if
    none), line_count, order_count (distinct orders) and moving_avg_7d, the
    mean daily sales over the seven calendar days ending that date, days
    without lines counting as zero.  The window runs over one row per day.
    """
    lines = _corrected_lines(spark, source_dir).where(F.col("sls_order_dt").isNotNull())
    per = (lines.groupBy(F.col("sls_order_dt").alias("order_date"))
           .agg(_sum0("sls_sales").alias("sales_amount"),
                _sum0("sls_quantity").alias("quantity"),
                F.count(F.lit(1)).alias("line_count"),
                F.count_distinct("sls_ord_num").alias("order_count")))
    week = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return per.withColumn("moving_avg_7d", F.sum("sales_amount").over(week) / F.lit(7.0))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per sales order.

    A product counts at its first line in the order, so that one pass over the order's lines
    counts products and customers.
    """
    lines = _dealt_lines(spark, source_dir, "sls_ord_num")
    nth = F.row_number().over(Window.partitionBy("sls_ord_num", "sls_prd_key").orderBy("sls_cust_id"))
    per_customer = (lines.withColumn("_new_product", (nth == 1) & F.col("sls_prd_key").isNotNull())
                    .groupBy("sls_ord_num", "sls_cust_id")
                    .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sls_quantity").alias("_quantity"),
                         F.sum("sls_sales").alias("_sales"), F.min("sls_order_dt").alias("_date"),
                         F.count_if("_new_product").alias("_products")))
    return (per_customer.groupBy(F.col("sls_ord_num").alias("order_number"))
            .agg(F.sum("_lines").alias("line_count"),
                 F.sum("_quantity").cast("bigint").alias("quantity"),
                 F.sum("_sales").cast("bigint").alias("sales_amount"),
                 F.min("_date").alias("order_date"),
                 F.count("sls_cust_id").alias("customer_count"),
                 F.sum("_products").alias("product_count")))


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of order lines shipped after their due date, per order month."""
    lines = _corrected_lines(spark, source_dir).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()
        & F.col("sls_due_dt").isNotNull())
    per = (lines.groupBy(R.month_start(F.col("sls_order_dt")).alias("month"))
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
                F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_ship_lines")))
    return per.withColumn("late_share", F.col("late_lines") / F.col("line_count"))


def customer_rfm(spark: SparkSession, source_dir: str,
                 as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    lines = _dealt_lines(spark, source_dir, "sls_cust_id", "sls_ord_num").where(F.col("sls_cust_id").isNotNull())
    d = F.col("sls_order_dt")
    per = lines.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max(F.when(d <= F.lit(as_of), d)).alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        _sum0("sls_sales").alias("sales_amount"))
    return per.select("customer_id", "last_order_date",
                      F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
                      "order_count", "sales_amount")


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest corrected sales among known CRM customers."""
    lines = _dealt_lines(spark, source_dir, "sls_cust_id", "sls_ord_num")
    # The cleaned customers hold exactly the non-NULL ids of the CRM extract.
    known = (read_source(spark, source_dir, "crm_cust_info").where(F.col("cst_id").isNotNull())
             .select(F.col("cst_id").alias("_id")).distinct())
    per = (lines.groupBy(F.col("sls_cust_id").alias("customer_id"))
           .agg(_sum0("sls_sales").alias("sales_amount"),
                F.count_distinct("sls_ord_num").alias("order_count"),
                F.count(F.lit(1)).alias("line_count"))
           .join(known, F.col("customer_id") == F.col("_id"), "left_semi"))
    order = [F.desc("sales_amount"), F.asc("customer_id")]
    # orderBy + limit plans a per-partition top-n merged on one task (n rows each).
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "customer_id", "sales_amount", "order_count", "line_count")


def customer_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's corrected sales per order date and cumulative to that date."""
    lines = _dealt_lines(spark, source_dir, "sls_cust_id", "sls_ord_num").where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    per = (lines.groupBy(F.col("sls_cust_id").alias("customer_id"),
                         F.col("sls_order_dt").alias("order_date"))
           .agg(_sum0("sls_sales").alias("day_sales"),
                F.count_distinct("sls_ord_num").alias("order_number_count")))
    w = (Window.partitionBy("customer_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return per.select("customer_id", "order_date", "day_sales",
                      F.sum("day_sales").over(w).cast("bigint").alias("cumulative_sales"),
                      "order_number_count")


def _customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """(customer, month) activity with sales, and the customer's first month."""
    lines = _corrected_lines(spark, source_dir).where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    per = (lines.groupBy(F.col("sls_cust_id").alias("customer_id"),
                         R.month_start(F.col("sls_order_dt")).alias("month"))
           .agg(F.sum("sls_sales").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return per.withColumn("first_month", first)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active customers per (first-order month, months since)."""
    act = _customer_months(spark, source_dir)
    offset = ((F.year("month") - F.year("first_month")) * 12
              + F.month("month") - F.month("first_month")).cast("int")
    per = (act.groupBy(F.col("first_month").alias("cohort_month"), offset.alias("month_offset"))
           .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return per.select("cohort_month", "month_offset", "customers", size.alias("cohort_size"))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, new (first month) and returning ordering customers and their sales."""
    act = _customer_months(spark, source_dir)
    is_new = F.col("month") == F.col("first_month")
    return act.groupBy("month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("sales"))), F.lit(0)).cast("bigint")
        .alias("new_sales"),
        F.coalesce(F.sum(F.when(~is_new, F.col("sales"))), F.lit(0)).cast("bigint")
        .alias("returning_sales"))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with two or more orders, by year of first order."""
    lines = _dealt_lines(spark, source_dir, "sls_cust_id", "sls_ord_num").where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    per = lines.groupBy("sls_cust_id").agg(
        F.year(F.min("sls_order_dt")).alias("first_year"),
        F.count_distinct("sls_ord_num").alias("_orders"))
    out = per.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
    return out.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog estimate of distinct customers per month."""
    lines = _corrected_lines(spark, source_dir).where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return (lines.groupBy(R.month_start(F.col("sls_order_dt")).alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.approx_count_distinct("sls_cust_id", rsd).cast("double")
                 .alias("est_customers")))


def heavy_hitter_products(spark: SparkSession, source_dir: str,
                          share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts per product combine map-side, so the shuffle carries one row per
    product per task; the counts are exact, well inside the allowed error.
    """
    sales = read_source(spark, source_dir, "crm_sales_details").select("sls_prd_key")
    total = sales.count()
    return (sales.groupBy(F.col("sls_prd_key").alias("product_number"))
            .agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
            .where(F.col("est_lines") >= F.lit(total * share)))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per product line (exact lower median)."""
    lines = _corrected_lines(spark, source_dir).where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    lead = (lines.select("sls_prd_key",
                         F.datediff("sls_ship_dt", "sls_order_dt").alias("lead_days"))
            .groupBy("sls_prd_key", "lead_days").agg(F.count(F.lit(1)).alias("_n")))
    current = (S.silver_products(spark, source_dir).where(F.col("prd_end_dt").isNull())
               .select(F.col("prd_key").alias("_key"), F.col("prd_line").alias("_line"))
               .distinct())
    tagged = lookup_join(lead, current, "sls_prd_key", "_key")
    hist = (tagged.groupBy(F.coalesce(F.col("_line"), F.lit("unknown")).alias("product_line"),
                           "lead_days")
            .agg(F.sum("_n").alias("_n")))
    # Histogram rows per line are bounded by the distinct lead times.
    w = Window.partitionBy("product_line").orderBy("lead_days")
    cum = hist.select("*", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))
                      .alias("_cum"),
                      F.sum("_n").over(Window.partitionBy("product_line")).alias("_total"))
    return cum.groupBy("product_line").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.min("lead_days").alias("min_days"),
        F.max("lead_days").alias("max_days"),
        (F.sum(F.col("lead_days") * F.col("_n")) / F.sum("_n")).alias("avg_days"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("lead_days")))
        .alias("median_days"))


def top_products_by_category(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by corrected sales within each category."""
    m = G.silver_model(spark, source_dir)
    pairs = (m.products.join(m.categories, F.col("cat_id") == F.col("id"), "inner")
             .select(F.col("prd_key").alias("_pn"), F.col("cat").alias("category")).distinct())
    per_product = (_corrected_lines(spark, source_dir).groupBy("sls_prd_key")
                   .agg(F.sum("sls_sales").alias("_s"), F.sum("sls_quantity").alias("_q")))
    per = (per_product.join(pairs, F.col("sls_prd_key") == F.col("_pn"), "inner")
           .select("category", F.col("sls_prd_key").alias("product_number"),
                   F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("sales_amount"),
                   F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("quantity")))
    top = top_n_per_group(per, ["category"],
                          [F.desc("sales_amount"), F.asc("product_number")], n)
    return top.select("category", F.col("rank").cast("int"), "product_number",
                      "sales_amount", "quantity")


def sales_at_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every corrected order line with the product version valid on its order date.

    A range join: equal product number plus ``start <= order date <= end``
    (open end allowed), done as one lookup so the hot product is broadcast or
    salted like any other key.
    """
    lines = _corrected_lines(spark, source_dir).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales")
    versions = S.silver_products(spark, source_dir).select(
        F.col("prd_key").alias("_key"), F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("cost"), F.col("prd_start_dt").alias("_start"),
        F.col("prd_end_dt").alias("_end"))
    valid = ((F.col("_start") <= F.col("sls_order_dt"))
             & (F.col("_end").isNull() | (F.col("_end") >= F.col("sls_order_dt"))))
    j = lookup_join(lines, versions, "sls_prd_key", "_key", extra=valid)
    margin = F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col("cost")
    return j.select(F.col("sls_ord_num").alias("order_number"),
                    F.col("sls_prd_key").alias("product_number"),
                    F.col("sls_order_dt").alias("order_date"),
                    F.col("sls_quantity").alias("quantity"),
                    F.col("sls_sales").alias("sales_amount"),
                    "product_id", "cost", margin.alias("margin"))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per product number, costed at the valid version."""
    rows = sales_at_product_version(spark, source_dir)
    costed = F.col("margin").isNotNull()
    return rows.groupBy("product_number").agg(
        _sum0("quantity").alias("quantity"),
        _sum0("sales_amount").alias("sales_amount"),
        F.count_if(costed).alias("costed_lines"),
        F.count_if(~costed).alias("uncosted_lines"),
        F.sum(F.when(costed, F.col("quantity").cast("bigint") * F.col("cost")))
        .cast("bigint").alias("cost_basis"),
        F.sum(F.when(costed, F.col("margin"))).cast("bigint").alias("margin"))


# Reference SQL (DuckDB) ---------------------------------------------------------------

_LINES = "silver_sales_corrected"
_STAR = "sales_star"

SALES_BY_COUNTRY_CATEGORY_SQL = f"""
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS line_count
FROM {_STAR} s GROUP BY ALL
"""

SALES_SUMMARY_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, product_line, country,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count
FROM {_STAR} s GROUP BY ALL
"""

SALES_BY_AGE_BAND_SQL = f"""
WITH a AS (
  SELECT *, year(order_date) - year(birth_date)
            - CASE WHEN month(order_date) < month(birth_date)
                     OR (month(order_date) = month(birth_date) AND day(order_date) < day(birth_date))
                   THEN 1 ELSE 0 END AS age
  FROM {_STAR} s
)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN 'under 25'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count
FROM a GROUP BY 1
"""

SALES_BY_GENDER_MARITAL_SQL = f"""
SELECT gender, marital_status, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count
FROM {_STAR} s GROUP BY ALL
"""

PRODUCT_LINE_SHARE_SQL = f"""
WITH p AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
  FROM {_STAR} s WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN sum(sales_amount) OVER (PARTITION BY order_year) = 0 THEN NULL
               ELSE sales_amount / sum(sales_amount) OVER (PARTITION BY order_year) END AS share
FROM p
"""

YOY_CATEGORY_GROWTH_SQL = f"""
WITH p AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
  FROM {_STAR} s WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT p.category, p.order_year, p.sales_amount, q.sales_amount AS prior_sales,
       CASE WHEN q.sales_amount IS NULL OR q.sales_amount = 0 THEN NULL
            ELSE (p.sales_amount - q.sales_amount) / q.sales_amount END AS growth
FROM p LEFT JOIN p q ON p.category = q.category AND p.order_year = q.order_year + 1
"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', sls_order_dt)::DATE AS month,
         CAST(sum(sls_sales) AS BIGINT) AS sales_amount, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
         count(*) AS line_count, count(DISTINCT sls_ord_num) AS order_count,
         count(DISTINCT sls_cust_id) AS customer_count
  FROM {_LINES} l GROUP BY 1
)
SELECT *, CASE WHEN month IS NULL THEN NULL ELSE CAST(sum(coalesce(sales_amount, 0)) OVER (
            ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS BIGINT) END AS running_sales
FROM m
"""

ORDER_TOTALS_SQL = f"""
SELECT sls_ord_num AS order_number, count(*) AS line_count,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
       min(sls_order_dt) AS order_date, count(DISTINCT sls_cust_id) AS customer_count,
       count(DISTINCT sls_prd_key) AS product_count
FROM {_LINES} l GROUP BY 1
"""

LATE_SHIPMENTS_SQL = f"""
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS line_count,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) / count(*) AS late_share
FROM {_LINES} l
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL
GROUP BY 1
"""

CUSTOMER_RFM_SQL = f"""
SELECT sls_cust_id AS customer_id,
       max(sls_order_dt) FILTER (WHERE sls_order_dt <= DATE '2026-01-01') AS last_order_date,
       CAST(DATE '2026-01-01' - max(sls_order_dt) FILTER (WHERE sls_order_dt <= DATE '2026-01-01')
            AS INTEGER) AS recency_days,
       count(DISTINCT sls_ord_num) AS order_count,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
FROM {_LINES} l WHERE sls_cust_id IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
WITH c AS (
  SELECT sls_cust_id AS customer_id, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount,
         count(DISTINCT sls_ord_num) AS order_count, count(*) AS line_count
  FROM {_LINES} l
  WHERE sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
  GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales_amount DESC, customer_id) AS INTEGER) AS rank, *
  FROM c) r
WHERE rank <= 10
"""

CUSTOMER_RUNNING_TOTALS_SQL = f"""
WITH d AS (
  SELECT sls_cust_id AS customer_id, sls_order_dt AS order_date,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS day_sales,
         count(DISTINCT sls_ord_num) AS order_number_count
  FROM {_LINES} l WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, order_date, day_sales,
       CAST(sum(day_sales) OVER (PARTITION BY customer_id ORDER BY order_date) AS BIGINT)
         AS cumulative_sales,
       order_number_count
FROM d
"""

_ACTIVE_SQL = f"""
  SELECT sls_cust_id AS customer_id, date_trunc('month', sls_order_dt)::DATE AS month,
         sum(sls_sales) AS sales,
         min(date_trunc('month', sls_order_dt)::DATE) OVER (PARTITION BY sls_cust_id) AS first_month
  FROM {_LINES} l WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
c AS (
  SELECT first_month AS cohort_month,
         CAST(date_diff('month', first_month, month) AS INTEGER) AS month_offset,
         count(*) AS customers
  FROM a GROUP BY 1, 2
)
SELECT *, max(CASE WHEN month_offset = 0 THEN customers END)
            OVER (PARTITION BY cohort_month) AS cohort_size
FROM c
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH a AS ({_ACTIVE_SQL})
SELECT month,
       count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month <> first_month) AS returning_customers,
       CAST(coalesce(sum(sales) FILTER (WHERE month = first_month), 0) AS BIGINT) AS new_sales,
       CAST(coalesce(sum(sales) FILTER (WHERE month <> first_month), 0) AS BIGINT) AS returning_sales
FROM a GROUP BY 1
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH c AS (
  SELECT sls_cust_id, CAST(year(min(sls_order_dt)) AS INTEGER) AS first_year,
         count(DISTINCT sls_ord_num) AS orders
  FROM {_LINES} l WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1
)
SELECT first_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM c GROUP BY 1
"""

SHIPPING_LEAD_TIMES_SQL = f"""
WITH cur AS (
  SELECT DISTINCT prd_key, prd_line FROM silver_products p WHERE prd_end_dt IS NULL
), l AS (
  SELECT coalesce(cur.prd_line, 'unknown') AS product_line,
         CAST(sls_ship_dt - sls_order_dt AS INTEGER) AS lead_days
  FROM {_LINES} s LEFT JOIN cur ON s.sls_prd_key = cur.prd_key
  WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
)
SELECT product_line, count(*) AS line_count, min(lead_days) AS min_days, max(lead_days) AS max_days,
       avg(lead_days) AS avg_days, CAST(quantile_disc(lead_days, 0.5) AS INTEGER) AS median_days
FROM l GROUP BY 1
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT p.prd_key, c.cat AS category
  FROM silver_products p JOIN erp_px_cat_g1v2 c ON p.cat_id = c.id
), s AS (
  SELECT pairs.category, l.sls_prd_key AS product_number,
         CAST(coalesce(sum(l.sls_sales), 0) AS BIGINT) AS sales_amount,
         CAST(coalesce(sum(l.sls_quantity), 0) AS BIGINT) AS quantity
  FROM {_LINES} l JOIN pairs ON l.sls_prd_key = pairs.prd_key GROUP BY 1, 2
)
SELECT category, rank, product_number, sales_amount, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
                 ORDER BY sales_amount DESC, product_number) AS INTEGER) AS rank FROM s) r
WHERE rank <= 5
"""

SALES_AT_PRODUCT_VERSION_SQL = f"""
SELECT l.sls_ord_num AS order_number, l.sls_prd_key AS product_number,
       l.sls_order_dt AS order_date, l.sls_quantity AS quantity, l.sls_sales AS sales_amount,
       p.prd_id AS product_id, p.prd_cost AS cost,
       CAST(l.sls_sales AS BIGINT) - CAST(l.sls_quantity AS BIGINT) * p.prd_cost AS margin
FROM {_LINES} l
LEFT JOIN silver_products p
  ON l.sls_prd_key = p.prd_key AND p.prd_start_dt <= l.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= l.sls_order_dt)
"""

PRODUCT_MARGIN_SQL = f"""
SELECT product_number, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
       count(*) FILTER (WHERE margin IS NOT NULL) AS costed_lines,
       count(*) FILTER (WHERE margin IS NULL) AS uncosted_lines,
       CAST(sum(CAST(quantity AS BIGINT) * cost) FILTER (WHERE margin IS NOT NULL) AS BIGINT) AS cost_basis,
       CAST(sum(margin) FILTER (WHERE margin IS NOT NULL) AS BIGINT) AS margin
FROM ({SALES_AT_PRODUCT_VERSION_SQL}) v GROUP BY 1
"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT sls_prd_key AS product_number, CAST(count(*) AS DOUBLE) AS est_lines
FROM crm_sales_details GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
"""

DAILY_SALES_DASHBOARD_SQL = f"""
WITH d AS (
  SELECT sls_order_dt AS order_date, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount,
         CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity, count(*) AS line_count,
         count(DISTINCT sls_ord_num) AS order_count
  FROM {_LINES} l WHERE sls_order_dt IS NOT NULL GROUP BY 1
)
SELECT *, sum(sales_amount) OVER (ORDER BY order_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS moving_avg_7d
FROM d
"""
