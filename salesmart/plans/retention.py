"""What the warehouse keeps: erasing customers, going back to an earlier refresh, forgetting refreshes.

Stored files are removed only by the process that wrote them. Folders of earlier
processes are listed in the commit log (layer ``_obsolete``) for whoever runs the storage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.params import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from salesmart.plans import loads
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import read_source

# Tables that hold personal data, in bronze and silver alike.
PERSONAL_TABLES = ("crm_cust_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101")
DEFAULT_CUSTOMER_IDS = tuple(range(20000, 20010))


def _drop_runs(wh: Warehouse, locations: set[str]) -> list[str]:
    """Remove run folders and log what became of each; returns those that are left to delete by hand."""
    left = wh.remove_runs(locations)
    wh.commit([{"layer": "_obsolete" if location in left else "_removed", "detail": location}
               for location in sorted(locations)])
    return left


# Erasure --------------------------------------------------------------------------------

def plain_number(value: Column) -> Column:
    """A customer number without case, spaces and hyphens."""
    return F.upper(F.translate(value, " -", ""))


def erp_number(cid: Column) -> Column:
    """The plain customer number in an ERP id, without one leading ``NAS``."""
    return F.regexp_replace(plain_number(cid), "^NAS", "")


def without_customers(bronze: Callable[[str], DataFrame], customer_ids: Sequence[int]) -> dict[str, DataFrame]:
    """The bronze tables of :data:`PERSONAL_TABLES` without the listed customers.

    A customer's numbers are those on CRM rows with the id. CRM rows with the id or one of
    the numbers go, and so do ERP rows whose id is one of the numbers but for case, spaces,
    hyphens and one leading ``NAS``. Order lines stay without their customer id.
    """
    listed = lambda column: F.coalesce(F.col(column).isin(list(customer_ids)), F.lit(False))
    customers, sales = bronze("crm_cust_info"), bronze("crm_sales_details")
    numbers = customers.where(listed("cst_id")).select(F.col("cst_key").alias("_number")).distinct()
    erp_numbers = numbers.select(plain_number(F.col("_number")).alias("_number")).distinct()
    kept = {
        "crm_cust_info": customers.where(~listed("cst_id")).join(numbers, F.col("cst_key") == F.col("_number"), "left_anti"),
        "crm_sales_details": sales.withColumn(
            "sls_cust_id", F.when(~listed("sls_cust_id"), F.col("sls_cust_id")))}
    for table in ("erp_cust_az12", "erp_loc_a101"):
        kept[table] = bronze(table).join(erp_numbers, erp_number(F.col("cid")) == F.col("_number"), "left_anti")
    return kept


def erase_customers(wh: Warehouse, customer_ids: Sequence[int], as_of: _dt.date = DEFAULT_AS_OF,
                    load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> list[dict]:
    """Erase customers from all layers; returns rows removed, cleared and left per table.

    Bronze is rewritten without them, rows of delivered files included, silver and gold are
    rebuilt from it, and all of it is published in one commit. Then every run folder goes
    that no table uses any more, as it may hold the erased rows: earlier refreshes cannot
    be restored afterwards. Where older processes wrote such folders, or delivered files,
    the commit log lists them as ``_obsolete``; the erasure is complete once they are deleted.
    """
    if wh.current_locations("fact"):
        raise ValueError("this warehouse keeps an incremental fact, which would still hold the customers")
    listed = F.col("sls_cust_id").isin(list(customer_ids))
    counted = {(layer, table): wh.read(layer, table).agg(
        F.count("*"), F.count_if(listed) if table == "crm_sales_details" else F.lit(0)).first()
        for layer in ("bronze", "silver") for table in PERSONAL_TABLES}

    kept = without_customers(lambda table: wh.read("bronze", table), customer_ids)
    entries = [loads.log_entry("bronze", table, *written) for table, written in wh.write_runs("bronze", kept).items()]
    new = {e["table_name"]: e["location"] for e in entries}
    bronze = lambda table: wh.spark.read.parquet(new[table]) if table in new else wh.read("bronze", table)
    silver = loads.write_silver(wh, bronze, as_of, load_ts)
    gold = loads.write_dimensions(wh, loads.reader_of(wh, silver, "silver")) if wh.current_locations("gold") else []
    # The rows of delivered files are part of the new extracts now.
    folded = [{**e, "status": "folded", "rows": 0} for table in new for e in wh.ledger_rows("delivery", table)
              if e["status"] == "appended"]
    loads.publish(wh, [*entries, *silver, *gold, *folded])

    current = {location for layer in loads.LAYERS for location, _ in wh.current_locations(layer).values()}
    deliveries = {wh.deliveries_dir(e["table_name"]) for e in folded}
    _drop_runs(wh, (wh.stored_runs() | deliveries) - current)
    after = {(e["layer"], e["table_name"]): e["rows"] for e in entries + silver}
    return [{"layer": layer, "table_name": table, "rows_removed": rows - after[layer, table], "rows_cleared": cleared,
             "rows_left": after[layer, table]} for (layer, table), (rows, cleared) in counted.items()]


def customer_erasure(spark: SparkSession, source_dir: str, customer_ids: Sequence[int] = DEFAULT_CUSTOMER_IDS,
                     as_of: _dt.date = DEFAULT_AS_OF, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Erase the listed customers from the warehouse, by default one newly loaded from the source tables."""
    wh = warehouse or Warehouse.fresh(spark)
    if warehouse is None:
        loads.warehouse_refresh(spark, source_dir, as_of, load_ts, warehouse=wh)
    report = erase_customers(wh, customer_ids, as_of, load_ts)
    return spark.createDataFrame([tuple(r.values()) for r in report],
                                 "layer STRING, table_name STRING, rows_removed BIGINT, rows_cleared BIGINT, rows_left BIGINT")


# Access ---------------------------------------------------------------------------------

def customer_access_report(spark: SparkSession, source_dir: str,
                           customer_ids: Sequence[int] = DEFAULT_CUSTOMER_IDS) -> DataFrame:
    """Every value that the source tables hold on the listed customers, with the rows that hold it.

    To a customer belong the rows that an erasure would remove or clear. A row can belong to
    several customers and counts for each.
    """
    tables = {table: read_source(spark, source_dir, table) for table in PERSONAL_TABLES}
    numbers = (tables["crm_cust_info"].where(F.col("cst_id").isin(list(customer_ids)))
               .select(F.col("cst_key").alias("_number"), F.col("cst_id").alias("_id")))
    by_number = numbers.groupBy("_number").agg(F.collect_set("_id").alias("_ids"))
    by_erp_number = numbers.groupBy(plain_number(F.col("_number")).alias("_number")).agg(F.collect_set("_id").alias("_ids"))
    listed = lambda column: F.array_compact(F.array(F.when(F.col(column).isin(list(customer_ids)), F.col(column))))
    none = F.array().cast("array<bigint>")
    owned = {"crm_sales_details": tables["crm_sales_details"].withColumn("_ids", listed("sls_cust_id"))}
    customers = tables["crm_cust_info"].join(by_number, F.col("cst_key") == F.col("_number"), "left")
    owned["crm_cust_info"] = customers.withColumn("_ids", F.array_union(listed("cst_id"), F.coalesce("_ids", none)))
    for table in ("erp_cust_az12", "erp_loc_a101"):
        owned[table] = tables[table].join(by_erp_number, erp_number(F.col("cid")) == F.col("_number"))
    report = None
    for table, rows in owned.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                           for c in tables[table].columns])
        part = (rows.select(F.explode("_ids").alias("customer_id"), values.alias("values"))
                .select("customer_id", F.lit(table).alias("table_name"), F.inline("values")).where("value is not null")
                .groupBy("customer_id", "table_name", "column_name", "value").agg(F.count("*").alias("row_count")))
        report = part if report is None else report.unionByName(part)
    return report


# Refreshes ------------------------------------------------------------------------------

def refreshes(wh: Warehouse) -> dict[str, list[dict]]:
    """Complete refreshes still stored, oldest first: their id and the log entries of their tables."""
    log = wh.entries()
    gone = {e["detail"] for e in log if e["layer"] in ("_removed", "_obsolete")}
    found = {}
    for mark in sorted((e for e in log if e["layer"] == "_refresh" and e["status"] == "published"),
                       key=lambda e: e["seq"]):
        tables = [e for e in log if e["commit_id"] == mark["commit_id"] and e["layer"] in loads.LAYERS]
        if not gone.intersection(e["location"] for e in tables):
            found[mark["file_name"]] = tables
    return found


def restore_refresh(wh: Warehouse, refresh_id: str | None = None) -> str:
    """Put all layers back to a stored refresh, by default the one before the current tables' refresh.

    One commit switches all tables; nothing is copied and no source is read. Restoring what
    is current already changes nothing. Returns the id of the restored refresh.
    """
    stored = refreshes(wh)
    current = {(layer, table): location for layer in loads.LAYERS
               for table, (location, _) in wh.current_locations(layer).items()}
    places = {key: {(e["layer"], e["table_name"]): e["location"] for e in tables} for key, tables in stored.items()}
    if refresh_id is None:
        order = list(stored)
        now = next((i for i, key in enumerate(order) if places[key] == current), len(order))
        if not now:
            raise LookupError("there is no earlier refresh to go back to")
        refresh_id = order[now - 1]
    if refresh_id not in stored:
        raise LookupError(f"refresh {refresh_id} is not stored in {wh.root}")
    if places[refresh_id] != current:
        loads.publish(wh, [{k: e[k] for k in ("layer", "table_name", "location", "rows", "elapsed_ms")}
                           for e in stored[refresh_id]])
    return refresh_id


def forget_refresh(wh: Warehouse, refresh_id: str) -> list[str]:
    """Remove the stored files that only this refresh uses; returns folders left to delete by hand."""
    stored = refreshes(wh)
    own = {e["location"] for e in stored.pop(refresh_id)}
    used = {e["location"] for tables in stored.values() for e in tables}
    used |= {location for layer in loads.LAYERS for location, _ in wh.current_locations(layer).values()}
    if own <= used:
        raise ValueError(f"refresh {refresh_id} is in use")
    return _drop_runs(wh, own - used)
