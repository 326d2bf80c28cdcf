"""Approximate and model queries checked against brute force or their error bounds."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.plans import analytics
from salesmart.plans import silver as S


def test_distinct_customer_estimates_within_five_percent(spark, small_dir):
    lines = S.silver_sales_corrected(spark, small_dir).where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy(F.trunc("sls_order_dt", "month"))
             .agg(F.count_distinct("sls_cust_id")).collect()}
    est = analytics.approx_distinct_customers_by_month(spark, small_dir).collect()
    assert {r["month"] for r in est} == set(exact)
    for r in est:
        assert abs(r["est_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_quantiles_within_rank_error(spark, odd_dir):
    star = analytics._star(spark, odd_dir).where(F.col("sales_amount").isNotNull())
    values = defaultdict(list)
    for r in star.select("category", "sales_amount").collect():
        values[r[0]].append(r[1])
    for r in analytics.approx_sales_quantiles(spark, odd_dir).collect():
        v = sorted(values[r["category"]])
        n = len(v)
        assert r["line_count"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_meet_thresholds(spark, small_dir):
    sales = spark.read.parquet(os.path.join(small_dir, "crm_sales_details.parquet"))
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("sls_prd_key").count().collect()}
    got = {r["product_number"]: r["est_lines"]
           for r in analytics.heavy_hitter_products(spark, small_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def _write_lines(spark, folder, lines):
    from salesmart.schemas import BRONZE_DDL
    rows = [(order, product, 1, 20240101, None, None, 1, 1, 1) for order, product in lines]
    spark.createDataFrame(rows, BRONZE_DDL["crm_sales_details"]).write.parquet(f"{folder}/crm_sales_details.parquet")
    return str(folder)
