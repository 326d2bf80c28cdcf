"""Distinct customers for any mix of years, categories and countries, from stored sketches.

Each cell of (order year, category, country) keeps one HyperLogLog sketch of its customers.
Sketches merge, so a customer in several cells counts once, and no sales rows are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.gold import sales_star
from salesmart.plans.warehouse import Warehouse

DIMENSIONS = ("order_year", "category", "country")
# 2 ** 17 registers: a standard error of 0.3%, at most 64 KB for a cell and exact counts for small ones.
REGISTER_BITS = 17


def customer_sketches(star: DataFrame) -> DataFrame:
    """One sketch of the customers of every cell; lines without a customer are left out."""
    return (star.where("customer_id is not null")
            .groupBy(F.year("order_date").alias("order_year"), "category", "country")
            .agg(F.hll_sketch_agg("customer_id", F.lit(REGISTER_BITS)).alias("customers")))


def store_sketches(wh: Warehouse, star: DataFrame) -> None:
    """Replace the warehouse's stored sketches."""
    location, rows, elapsed = wh.write_run("reach", "customers", customer_sketches(star))
    wh.commit([{"layer": "reach", "table_name": "customers", "location": location, "rows": rows, "elapsed_ms": elapsed}])


def estimate_customers(wh: Warehouse, where: Column | str = "true") -> float:
    """Distinct customers over all cells that meet a condition on their dimensions."""
    found = wh.read("reach", "customers").where(where).agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0]
    return float(found or 0)


def reach_by_grouping(sketches: DataFrame) -> DataFrame:
    """Estimated customers for every combination of values in every subset of the dimensions."""
    merged = sketches.cube(*DIMENSIONS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("est_customers"),
        *[F.grouping(name).alias(f"_{name}") for name in DIMENSIONS])
    used = F.concat_ws(",", *[F.when(F.col(f"_{name}") == 0, F.lit(name)) for name in DIMENSIONS])
    # Without any sale, the empty grouping would still give a row.
    return merged.where("est_customers > 0").select(used.alias("grouped_by"), *DIMENSIONS, "est_customers")


def customer_reach(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the sketches of the corrected sales and estimate the customers of every grouping from them."""
    wh = warehouse or Warehouse.fresh(spark)
    store_sketches(wh, sales_star(spark, source_dir))
    return reach_by_grouping(wh.read("reach", "customers"))
