"""Quality findings kept current while delivered files arrive.

Every check is a count per key: how many rows hold a key decides whether it is a finding.
The counts are stored as increments, one set for the first rows and one per run, so a run
reads only the new files' rows and the stored counts of the keys in them. Counts, findings
and the list of files taken in are published in one commit; a stopped run starts again with
its first file.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import functions as R
from salesmart.operators.partitions import deal_by
from salesmart.params import DEFAULT_AS_OF
from salesmart.plans import quality
from salesmart.plans.deliveries import append_accepted, decide_files
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import deliveries as D
from salesmart.sources import read_source
from salesmart.sources.tables import source_path

CHECKS = ("duplicate_key_report", "orphan_fact_rows", "repeated_sales_lines", "sales_consistency_report",
          "invalid_int_dates", "date_order_violations")
LAYER = "monitoring"


def _counted(check: str, key: Column, when: Column) -> Column:
    """One counted row of a check under ``key``."""
    return F.when(when, F.struct(F.lit(check).alias("check_name"), key.alias("key")))


def key_counts(customers: DataFrame, sales: DataFrame, sales_rows: int, as_of: _dt.date) -> DataFrame:
    """Counts per check and key of CRM customers and order lines that carry their file's ``position``.

    ``customers`` counts the other side of a lookup. Each check groups the columns that it needs;
    only doubtful lines are looked at for the rarer findings. ``sales_rows`` sizes the tasks that
    count equal lines, as nearly every line is a key of its own.
    """
    columns = [c for c in sales.columns if c != "position"]
    # A hash passes over NULLs, so where they stand is hashed too.
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    # The digest alone tells lines apart; the longer text key is built once they are counted.
    lines = deal_by(sales.select("position", "sls_ord_num", "sls_prd_key", digest.alias("digest")), ["digest"], sales_rows)
    line_key = F.concat_ws(" ", "sls_ord_num", "sls_prd_key", F.hex("digest")).alias("key")
    ids = customers.select("position", F.col("cst_id").alias("key"))
    lookups = sales.select("position", F.col("sls_cust_id").alias("key"), F.lit(1).alias("rows"), F.lit(0).alias("customers")).unionByName(
        ids.where("key is not null").select("*", F.lit(0).alias("rows"), F.lit(1).alias("customers")))
    wrong_dates = {c: F.coalesce(R.int_date_fails(c, as_of), F.lit(False)) for c in quality.SALES_DATE_COLUMNS}
    late = F.coalesce(quality.late_order_date(), F.lit(False))
    doubtful = sales.where(reduce(or_, wrong_dates.values(), quality.inconsistent_amounts() | late))
    found = F.array(
        _counted("sales_consistency_report", F.to_json(F.struct("sls_sales", "sls_quantity", "sls_price")), quality.inconsistent_amounts()),
        *[_counted("invalid_int_dates", F.to_json(F.struct(F.nullif(F.col(c), F.lit(0)).alias(c), F.lit(c).alias("column"))), wrong)
          for c, wrong in wrong_dates.items()],
        _counted("date_order_violations", F.lit("all lines"), late))
    one, none = F.count("*").alias("rows"), F.lit(0).cast("long").alias("customers")
    parts = [
        lines.groupBy("position", "sls_ord_num", "sls_prd_key", "digest").agg(one).select(
            "position", F.lit("repeated_sales_lines").alias("check_name"), line_key, "rows", none),
        ids.groupBy("position", "key").agg(one).select("position", F.lit("duplicate_key_report").alias("check_name"),
                                                       F.col("key").cast("string"), "rows", none),
        lookups.groupBy("position", "key").agg(F.sum("rows").alias("rows"), F.sum("customers").alias("customers")).select(
            "position", F.lit("orphan_fact_rows").alias("check_name"), F.col("key").cast("string"), "rows", "customers"),
        doubtful.select("position", F.explode(F.array_compact(found)).alias("c")).groupBy("position", "c.check_name", "c.key").agg(one)
        .select("position", "check_name", "key", "rows", none)]
    return reduce(DataFrame.unionByName, parts)


def findings(rows: Column, customers: Column) -> Column:
    """Findings that a key with these counts stands for."""
    check, one = F.col("check_name"), lambda condition: condition.cast("long")
    return (F.when(check == "date_order_violations", rows)
            .when(check == "repeated_sales_lines", one(rows > 1))
            .when(check == "duplicate_key_report", one((rows > 1) | (F.col("key").isNull() & (rows > 0))))
            .when(check == "orphan_fact_rows", one((rows > 0) & (customers == 0)))
            .otherwise(one(rows > 0)))


def _stored(wh: Warehouse, table: str) -> DataFrame | None:
    """All published increments of a monitoring table."""
    places = [e["location"] for e in wh.entries() if e["layer"] == LAYER and e["table_name"] == table and e["location"]]
    return wh.spark.read.parquet(*places) if places else None


def current_findings(wh: Warehouse) -> DataFrame:
    """Every key that is a finding now: check_name, key, its rows and how many findings it stands for."""
    counts = _stored(wh, "counts").groupBy("check_name", "key").agg(
        F.sum("rows").alias("rows"), F.sum("customers").alias("customers"))
    return counts.select("check_name", "key", "rows", findings(F.col("rows"), F.col("customers")).alias("findings")).where(
        "findings > 0")


def _count_first_rows(wh: Warehouse, first_rows: dict[str, DataFrame], as_of: _dt.date) -> None:
    """Count the rows that were there before any file and publish their findings."""
    customers, sales = (first_rows[table].withColumn("position", F.lit(0)) for table in ("crm_cust_info", "crm_sales_details"))
    # Every key has one row here, so the findings add up without grouping by key. Nearly all keys are
    # order lines: their findings are counted while they are written, and only the other keys are read again.
    lines, repeated = F.col("check_name") == "repeated_sales_lines", Observation()
    counts, *_ = wh.write_run(LAYER, "counts", key_counts(customers, sales, sales.count(), as_of).observe(
        repeated, F.count_if((F.col("rows") > 1) & lines).alias("findings")))
    found = wh.spark.read.parquet(counts).where(~lines).groupBy("check_name").agg(
        F.sum(findings(F.col("rows"), F.col("customers"))).alias("change"))
    checks = wh.spark.createDataFrame([(check,) for check in CHECKS], "check_name STRING")
    change = F.when(lines, F.lit(repeated.get["findings"])).otherwise(F.coalesce("change", F.lit(0)))
    written, *_ = wh.write_run(LAYER, "history", checks.join(found, "check_name", "left").select(
        F.lit(None).cast("string").alias("file_name"), "check_name", change.alias("findings"), change.alias("change")))
    wh.commit([{"layer": LAYER, "table_name": "counts", "location": counts},
               {"layer": LAYER, "table_name": "history", "location": written}])


def take_in(wh: Warehouse, lines: DataFrame, first_rows: dict[str, DataFrame], as_of: _dt.date = DEFAULT_AS_OF,
            max_files: int | None = None) -> None:
    """Load the next delivered files into bronze and bring the findings up to date.

    Files not taken in before come in order of arrival, at most ``max_files``. ``first_rows``
    are the bronze rows that were there before any file; they are counted once, before the first.
    """
    spark = wh.spark
    if _stored(wh, "history") is None:
        _count_first_rows(wh, first_rows, as_of)
    taken = wh.ledger(LAYER, "files").select("file_name")
    waiting = (lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
               .join(taken, "file_name", "left_anti").orderBy("received_at", "file_name"))
    names = [r.file_name for r in (waiting if max_files is None else waiting.limit(max_files)).collect()]
    if not names:
        return
    # One row per file: small beside the files' lines.
    files = spark.createDataFrame([(name, i) for i, name in enumerate(names, 1)], "file_name STRING, position INT")
    parsed, decisions = decide_files(lines.join(F.broadcast(files.select("file_name")), "file_name", "left_semi"))
    parsed = parsed.persist()
    decided = decisions.collect()
    for kind in ("customers", "sales"):
        append_accepted(wh, parsed, decided, kind)
    accepted = {r.file_name: r for r in decided if r.status == "loaded"}
    loaded = F.broadcast(files.where(F.col("file_name").isin(list(accepted))))
    rows = {table: D.typed_rows(parsed, kind, keep=("file_name",)).join(loaded, "file_name").drop("file_name")
            for kind, table in D.FILE_KINDS.values()}
    sales_rows = sum(r.loaded_rows for r in accepted.values() if r.kind == "sales")
    counts, *_ = wh.write_run(LAYER, "counts", key_counts(rows["crm_cust_info"], rows["crm_sales_details"], sales_rows, as_of))
    parsed.unpersist()

    fresh = spark.read.parquet(counts)
    # The files' keys are looked up among all stored ones, which need no sorting for it.
    keys = fresh.select(F.col("check_name").alias("_check"), F.col("key").alias("_key")).distinct().hint("shuffle_hash")
    known = (_stored(wh, "counts").join(keys, (F.col("check_name") == F.col("_check")) & F.col("key").eqNullSafe(F.col("_key")),
                                        "left_semi").groupBy("check_name", "key")
             .agg(F.sum("rows").alias("rows"), F.sum("customers").alias("customers")))
    steps = fresh.unionByName(known.withColumn("position", F.lit(-1)))
    so_far = Window.partitionBy("check_name", "key").orderBy("position")
    after = findings(F.sum("rows").over(so_far), F.sum("customers").over(so_far))
    changes = (steps.select("position", "check_name", "key", after.alias("after"))
               .withColumn("change", F.col("after") - F.coalesce(F.lag("after").over(so_far), F.lit(0)))
               .where("position >= 0").groupBy("position", "check_name").agg(F.sum("change").alias("change")))
    # One row per file and check from here on.
    totals = _stored(wh, "history").groupBy("check_name").agg(F.sum("change").alias("before"))
    history = (files.select("*", F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
               .join(changes, ["position", "check_name"], "left").join(totals, "check_name")
               .select("file_name", "position", "check_name", "before", F.coalesce("change", F.lit(0)).alias("change")))
    running = F.sum("change").over(Window.partitionBy("check_name").orderBy("position"))
    written, *_ = wh.write_run(LAYER, "history", history.select("file_name", "check_name", (F.col("before") + running).alias("findings"),
                                                                "change"))
    wh.commit([{"layer": LAYER, "table_name": "counts", "location": counts},
               {"layer": LAYER, "table_name": "history", "location": written},
               *[{"layer": LAYER, "table_name": "files", "file_name": name, "status": "counted"} for name in names]])


def delivery_quality(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                     warehouse: Warehouse | None = None, max_files: int | None = None) -> DataFrame:
    """Findings of every check after each file of ``delivery_lines``, and their change by it."""
    wh = warehouse or Warehouse.fresh(spark)
    tables = ("crm_cust_info", "crm_sales_details")
    if wh.location("bronze", tables[0]) is None:
        wh.adopt("bronze", {table: source_path(source_dir, table) for table in tables})
    take_in(wh, read_source(spark, source_dir, "delivery_lines"),
            {table: wh.read("bronze", table, with_deliveries=False) for table in tables}, as_of, max_files)
    return _stored(wh, "history").where("file_name is not null")
