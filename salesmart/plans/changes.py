"""What changed in a table from one refresh to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.retention import refreshes
from salesmart.plans.warehouse import Warehouse


def block_digests(rows: DataFrame, block: Column) -> DataFrame:
    """A row count and two sums of row hashes for every block of rows, whatever their order."""
    # The hashes skip NULLs, so which columns are NULL is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    return rows.groupBy(block.alias("block")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(nulls, *rows.columns).cast("decimal(38,0)")).alias("first"),
        F.sum(F.xxhash64(*reversed(rows.columns), nulls).cast("decimal(38,0)")).alias("second"))


def compare_rows(earlier: DataFrame, later: DataFrame, key: Sequence[str], block: Column) -> DataFrame:
    """Keys whose rows differ between two versions of a table, repeated rows counted.

    ``block`` puts neighbouring keys together. Blocks with equal digests are not compared
    any further, so where little changed, few rows are shuffled. In the others, equal rows
    (NULL equal to NULL) pair off and the rest is counted per key.

    Returns the key, ``change`` (``added`` if the earlier version lacks the key, ``removed`` if
    the later does, else ``changed``), ``rows_gone`` and ``rows_new``.
    """
    columns = earlier.columns
    old, new = block_digests(earlier, block), block_digests(later.select(columns), block)
    differs = (old.unionByName(new).groupBy("block", "n", "first", "second").agg(F.count("*").alias("sides"))
               .where("sides = 1").select(F.col("block").alias("_block")).distinct())
    opened = [rows.select(*columns, F.lit(side).alias("_side")).join(differs, block.eqNullSafe(F.col("_block")), "left_semi")
              for rows, side in ((earlier, -1), (later, 1))]
    per_row = opened[0].unionByName(opened[1]).groupBy(*columns).agg(
        F.sum("_side").alias("_surplus"), F.count_if(F.col("_side") < 0).alias("_old"), F.count_if(F.col("_side") > 0).alias("_new"))
    per_key = per_row.groupBy(*key).agg(
        F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("rows_gone"),
        F.sum(F.greatest("_surplus", F.lit(0))).alias("rows_new"), F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    change = F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").otherwise("changed")
    return per_key.where("rows_gone + rows_new > 0").select(*key, change.alias("change"), "rows_gone", "rows_new")


SALES_KEY = ("sls_ord_num", "sls_prd_key")


def compare_sales(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Order lines that changed; a thousand neighbouring order numbers share a block."""
    return compare_rows(earlier, later, SALES_KEY, F.expr("left(sls_ord_num, length(sls_ord_num) - 3)"))


def refresh_changes(wh: Warehouse, earlier_id: str, later_id: str) -> DataFrame:
    """Bronze order lines that changed between two stored refreshes of a warehouse."""
    stored = refreshes(wh)
    places = [next(e["location"] for e in stored[key] if (e["layer"], e["table_name"]) == ("bronze", "crm_sales_details"))
              for key in (earlier_id, later_id)]
    return compare_sales(*map(wh.spark.read.parquet, places))
