"""Join operators: dimension lookups and NOT IN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "left", extra: Column | None = None) -> DataFrame:
    """Join every ``fact`` row to the ``dim`` rows whose ``dim_key`` equals ``fact_key``.

    The plan is the same at every size: Spark broadcasts the dimension while its
    bytes allow and otherwise joins by key, splitting skewed keys at run time.
    ``extra`` adds a non-equi condition (e.g. a validity range). Column names must
    not clash.
    """
    cond = fact[fact_key] == dim[dim_key]
    return fact.join(dim, cond if extra is None else cond & extra, how)


def keys_not_in(left: DataFrame, left_key: Column | str, right: DataFrame,
                right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the right keys, with SQL's NULL rules.

    If any right key is NULL nothing qualifies; if the right side is empty every
    left row qualifies (NULL keys included); otherwise rows with a non-NULL key
    that matches no right key.  Spark's null-aware anti join would broadcast
    the right side whatever its size; here a one-row summary of the right side
    decides the NULL cases and a regular anti join (broadcast or sort-merge,
    chosen by the planner) does the rest.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    stats = right.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col(right_key).isNull()).alias("nulls")).first()
    if stats["nulls"] > 0:
        return left.where(F.lit(False))
    if stats["n"] == 0:
        return left
    keys = right.select(F.col(right_key).alias("_right_key")).distinct()
    tagged = left.withColumn("_left_key", lk)
    return (tagged.where(F.col("_left_key").isNotNull())
            .join(keys, F.col("_left_key") == F.col("_right_key"), "left_anti")
            .drop("_left_key"))
