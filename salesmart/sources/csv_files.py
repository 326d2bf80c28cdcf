"""CSV extracts read by position into declared types."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import BRONZE_DDL, MAX_TEXT_LENGTH, schema

# A text no extract contains.  With it as ``nullValue`` a bare empty field still
# reads as NULL while a quoted empty field ("") reads as ``emptyValue``, the
# empty string, instead of being folded into NULL too.
_UNUSED_NULL_TOKEN = "\u0000"


def csv_ingest(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headered CSV extract into ``table``'s declared bronze types.

    Columns bind by position (the header row is skipped, not matched); any
    value that does not fit its type fails the read (``FAILFAST``), and so does a
    text longer than the tables allow.  Quoted
    fields may hold commas and line breaks; a bare empty field is NULL, ``""`` an empty
    string.  Because of the line breaks one task reads a whole file: deliver a large
    extract as a folder of files, each with its header.
    """
    rows = (spark.read.schema(BRONZE_DDL[table])
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("mode", "FAILFAST")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _UNUSED_NULL_TOKEN)
            .option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss][.SSSSSS]")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    return rows.select(*[_within_limit(name) if kind == "string" else F.col(name)
                         for name, kind in rows.dtypes])


def _within_limit(name: str):
    too_long = F.raise_error(F.lit(f"{name} holds a text of more than {MAX_TEXT_LENGTH} characters"))
    return F.when(F.char_length(name) > MAX_TEXT_LENGTH, too_long.cast("string")).otherwise(F.col(name)).alias(name)


def read_extract(spark: SparkSession, path: str | Sequence[str], table: str) -> DataFrame:
    """Read an extract by its file type: CSV by position, otherwise Parquet.

    An extract delivered in several parts is named by the paths of all of them.

    A Parquet extract whose stored columns are not the declared ones is refused; read
    with the declared schema, a renamed column would turn into NULLs.
    """
    if not isinstance(path, str):
        return reduce(DataFrame.unionByName, [read_extract(spark, part, table) for part in path])
    if path.lower().endswith(".csv"):
        return csv_ingest(spark, path, table)
    rows = spark.read.parquet(path)
    declared = [(f.name, f.dataType.simpleString()) for f in schema(BRONZE_DDL[table]).fields]
    if rows.dtypes != declared:
        raise ValueError(f"{path} stores {rows.dtypes}, but {table} is declared as {declared}")
    return rows
