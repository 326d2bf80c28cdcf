"""Source tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import BRONZE_DDL


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table with its declared schema.

    Declaring the schema skips footer inference and makes a drifted extract
    fail at read time instead of silently changing a column's type.
    """
    reader = spark.read
    if table in BRONZE_DDL:
        reader = reader.schema(BRONZE_DDL[table])
    return reader.parquet(source_path(source_dir, table))


def read_sources(spark: SparkSession, source_dir: str,
                 tables: Sequence[str]) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_dir, t) for t in tables}
