"""Tables that grow with each delivery: customer history and the sales fact with stable keys.

Both take delivered files in arrival order (``received_at``, then name), load each file
whole or reject it, and note it in the warehouse's commit log together with the rows it
changed. Applying the same deliveries again changes nothing, and a run that was stopped
goes on with the next file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators import latest_per_key, surrogate_key
from salesmart.params import DEFAULT_LOAD_TS
from salesmart.plans import deliveries as V
from salesmart.plans import gold as G
from salesmart.plans import silver as S
from salesmart.plans.warehouse import Warehouse, file_key_col
from salesmart.sources import deliveries as D
from salesmart.sources import read_source
from salesmart.sources.tables import source_path

TRACKED = {"customer_number": "cst_key", "first_name": "cst_firstname", "last_name": "cst_lastname",
           "marital_status": "cst_marital_status", "gender": "cst_gndr"}


def customer_versions(first: DataFrame, delivered: DataFrame,
                      load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Every version of each customer's tracked attributes, with the days it was valid.

    ``first`` holds raw customer records known from the start; their versions have no
    ``valid_from``. ``delivered`` holds raw records with ``received_at``. The records of
    one day are cleaned together into one per customer, which starts a new version
    where it differs from the customer's record before it.
    """
    rows = delivered.where("cst_id IS NOT NULL").withColumn(
        "_delivery", F.struct(F.to_date("received_at").alias("day"), "cst_id"))
    latest = latest_per_key(rows, "_delivery", "cst_create_date",
                            ties=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    later = (S.clean_customer_rows(latest, load_ts, keep=["_delivery"])
             .withColumn("valid_from", F.col("_delivery.day")).drop("_delivery"))
    records = (S.clean_customers(first, load_ts).withColumn("valid_from", F.lit(None).cast("date"))
               .unionByName(later)
               .select(F.col("cst_id").alias("customer_id"), "valid_from",
                       F.struct(*[F.col(source).alias(name) for name, source in TRACKED.items()]).alias("record")))
    by_day = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    changed = (records.withColumn("before", F.lag("record").over(by_day))
               .where(~F.col("record").eqNullSafe(F.col("before"))))
    next_from = F.lead("valid_from").over(by_day)
    return changed.select("customer_id", F.row_number().over(by_day).alias("version"), "record.*", "valid_from",
                          F.date_sub(next_from, 1).alias("valid_to"), next_from.isNull().alias("is_current"))


def customer_dimension_history(spark: SparkSession, source_dir: str,
                               load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Append delivered customer files to bronze once and publish the customers' history.

    The history is derived from the typed bronze records, so a file that arrives late for
    its day still takes its place.
    """
    wh = warehouse or Warehouse.fresh(spark)
    if wh.location("bronze", "crm_cust_info") is None:
        wh.adopt("bronze", {"crm_cust_info": source_path(source_dir, "crm_cust_info")})
    lines = read_source(spark, source_dir, "delivery_lines").where(F.col("file_name").endswith("cust_info.csv"))
    parsed, decisions = V.decide_files(lines)
    V.append_accepted(wh, parsed, decisions, "customers")
    first = wh.read("bronze", "crm_cust_info", with_deliveries=False)
    delivered = wh.delivered("crm_cust_info")
    if delivered is None:
        delivered = first.limit(0).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    location, rows, elapsed = wh.write_run("history", "customers", customer_versions(first, delivered, load_ts))
    wh.commit([{"layer": "history", "table_name": "customers", "location": location, "rows": rows,
                "elapsed_ms": elapsed}])
    return wh.read("history", "customers")


def _new_keys(ids: DataFrame, known: DataFrame | None, known_rows: int) -> DataFrame:
    """Keys for ids that have none yet, continuing after ``known_rows``.

    ``ids`` has ``customer_id`` and ``arrival``; ids are numbered by first arrival, then
    ascending.
    """
    unseen = ids.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("arrival").alias("arrival"))
    if known is not None:
        unseen = unseen.join(known, "customer_id", "left_anti")
    numbered = surrogate_key(unseen, [F.asc("arrival"), F.asc("customer_id")], "customer_key")
    return numbered.select("customer_id", (F.col("customer_key") + known_rows).alias("customer_key"))


def _start_fact(wh: Warehouse, customers: DataFrame, sales: DataFrame, load_ts: _dt.datetime) -> None:
    """Number the known customers and store the cleaned lines of the sales extract."""
    keys = _new_keys(customers.select(F.col("cst_id").alias("customer_id"), F.lit("").alias("arrival")), None, 0)
    written = wh.write_runs("fact", {"customer_keys": keys, "sales_lines": S.clean_sales(sales, load_ts, corrected=True)})
    wh.commit([{"layer": "fact", "table_name": table, "location": location, "rows": rows, "elapsed_ms": elapsed}
               for table, (location, rows, elapsed) in written.items()])


def apply_deliveries(wh: Warehouse, lines: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                     max_files: int | None = None) -> int:
    """Add delivered files that the fact does not hold yet, at most ``max_files``; returns how many.

    Cleaned sales lines go to a partition per file. New customers continue the
    numbering. One commit makes both visible.
    """
    parsed, decisions = V.decide_files(lines)
    done = wh.ledger("delivery", "sales_lines").select("file_name")
    pending = decisions.join(done, "file_name", "left_anti").orderBy("received_at", "file_name")
    todo = (pending if max_files is None else pending.limit(max_files)).collect()
    if not todo:
        return 0
    # One row per file of this run.
    files = wh.spark.createDataFrame(
        [(r["file_name"], f"{r['received_at'].isoformat(sep=' ', timespec='microseconds')} {r['file_name']}")
         for r in todo if r["status"] == "loaded"], "file_name STRING, arrival STRING")
    accepted = parsed.join(files, "file_name")
    entries = []
    if any(r["kind"] == "customers" and r["loaded_rows"] for r in todo):
        known = wh.read("fact", "customer_keys")
        ids = D.typed_rows(accepted, "customers", keep=("arrival",)).select(
            F.col("cst_id").alias("customer_id"), "arrival")
        fresh = _new_keys(ids, known, wh.current_locations("fact")["customer_keys"][1])
        location, rows, elapsed = wh.write_run("fact", "customer_keys", known.unionByName(fresh))
        entries.append({"layer": "fact", "table_name": "customer_keys", "location": location, "rows": rows,
                        "elapsed_ms": elapsed})
    if any(r["kind"] == "sales" and r["loaded_rows"] for r in todo):
        sales = D.typed_rows(accepted, "sales", keep=("file_name",)).withColumn("_file", file_key_col(F.col("file_name")))
        wh.write_deliveries("sales_lines", S.clean_sales(sales, load_ts, corrected=True, keep=["_file"]), "fact")
    entries += [{"layer": "delivery", "table_name": "sales_lines", "file_name": r["file_name"],
                 "status": "rejected" if r["status"] != "loaded" else "appended" if r["kind"] == "sales" else "keyed",
                 "rows": r["loaded_rows"], "detail": r["received_at"].isoformat(sep=" ")} for r in todo]
    wh.commit(entries)
    return len(todo)


def incremental_fact_refresh(spark: SparkSession, source_dir: str,
                             load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                             warehouse: Warehouse | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Carry new deliveries into the corrected sales fact and return the whole fact.

    Stored lines keep the customer's id, and the key is looked up when the fact is read:
    a sale that came before its customer gets the key as soon as the customer arrives,
    without rewriting a line. A customer's key never changes.
    """
    wh = warehouse or Warehouse.fresh(spark)
    if wh.location("fact", "sales_lines") is None:
        _start_fact(wh, read_source(spark, source_dir, "crm_cust_info"),
                    read_source(spark, source_dir, "crm_sales_details"), load_ts)
    apply_deliveries(wh, read_source(spark, source_dir, "delivery_lines"), load_ts, max_files)
    return G.build_fact_sales(wh.read("fact", "sales_lines"), G.dim_products_current(spark, source_dir),
                              wh.read("fact", "customer_keys"))
