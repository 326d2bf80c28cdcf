"""Jobs over delivered CSV files: ingest, quarantine, checks and incremental loads.

Deliveries arrive as raw lines (see :mod:`salesmart.sources.deliveries`).
A file is accepted or rejected whole.  Accepted rows are appended to their
bronze table through the warehouse's per-file delivery partitions and ledger,
which makes every append exactly-once: a file already in the ledger is
skipped, and a file whose write was interrupted is rewritten whole before its
ledger row is committed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import functions as R
from salesmart.operators import latest_per_key
from salesmart.params import DEFAULT_LOAD_TS
from salesmart.plans import silver as S
from salesmart.plans.warehouse import Warehouse, file_key_col
from salesmart.sources import read_source
from salesmart.sources import deliveries as D
from salesmart.sources.tables import source_path

DECISION_COLUMNS = ["file_name", "kind", "status", "data_rows", "loaded_rows"]


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "source_lines")


def decide_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed data lines, one decision row per file) for a set of delivered lines."""
    parsed = D.parse_lines(lines)
    return parsed, D.file_decisions(parsed, lines)


def append_accepted(wh: Warehouse, parsed: DataFrame, decisions: DataFrame | list, kind: str,
                    ledger_status: str = "appended") -> list[dict]:
    """Append the rows of accepted files of ``kind`` to their bronze table, once.

    ``decisions`` is the per-file decision table (or its collected rows: one
    row per file).  Files already in the ledger are skipped.  The accepted
    files' rows are written into their per-file partitions in one job, then
    the ledger rows of every decided file (accepted or rejected) are committed
    together.  Returns the committed ledger entries in arrival order.
    """
    table = {k: t for k, t in D.FILE_KINDS.values()}[kind]
    done = {e["file_name"] for e in wh.ledger_rows("delivery", table)}
    rows = decisions if isinstance(decisions, list) else decisions.collect()
    pending = sorted((r for r in rows if r["kind"] == kind and r["file_name"] not in done),
                     key=lambda r: (r["received_at"], r["file_name"]))
    if not pending:
        return []
    accepted = [r["file_name"] for r in pending if r["status"] == "loaded"]
    if accepted:
        rows = (D.typed_rows(parsed.where(F.col("file_name").isin(accepted)), kind,
                             keep=("file_name",))
                .withColumn("_file", file_key_col(F.col("file_name"))).drop("file_name"))
        wh.write_deliveries(table, rows)
    entries = [{"layer": "delivery", "table_name": table, "file_name": r["file_name"],
                "status": ledger_status if r["status"] == "loaded" else "rejected",
                "rows": int(r["loaded_rows"]),
                "detail": r["received_at"].isoformat(sep=" ")}
               for r in pending]
    wh.commit(entries)
    return entries


def _ingest(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Parse the delivered lines once (kept for this run), decide every file and
    append accepted files to their bronze tables."""
    lines = _lines(spark, source_dir)
    parsed, decisions = decide_files(lines)
    parsed = parsed.persist()
    try:
        decided = D.file_decisions(parsed, lines).collect()
        for kind in ("customers", "sales"):
            append_accepted(wh, parsed, decided, kind)
    finally:
        parsed.unpersist()
    return spark.createDataFrame(decided, decisions.schema)


def extract_csv_ingest(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Parse every delivered file, append accepted files' typed rows to bronze and
    report one row per file: kind, status, data_rows and loaded_rows."""
    wh = warehouse or Warehouse.fresh(spark)
    return _ingest(spark, source_dir, wh).select(*DECISION_COLUMNS)


def delivery_quarantine(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Every data line that on its own would reject its file, with the first reason.

    The failing lines are written to the warehouse's quarantine layer, apart
    from any loaded rows, and the published quarantine table is returned.
    """
    wh = warehouse or Warehouse.fresh(spark)
    parsed = D.parse_lines(_lines(spark, source_dir))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason",
                                                            "line")
    location, rows, _ = wh.write_run("quarantine", "delivery_lines", bad)
    wh.commit([{"layer": "quarantine", "table_name": "delivery_lines", "location": location,
                "rows": rows}])
    return wh.read("quarantine", "delivery_lines")


def extract_load_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: data lines, rows loaded, header match and whether counts agree."""
    lines = _lines(spark, source_dir)
    _, decisions = decide_files(lines)
    head = D.header_fields(lines)
    j = decisions.join(head, "file_name", "left")
    return j.select("file_name", F.col("data_rows").alias("source_rows"), "loaded_rows",
                    F.coalesce("header_matches", F.lit(False)).alias("header_matches"),
                    (F.col("data_rows") == F.col("loaded_rows")).alias("counts_match"))


def late_arrival_report(spark: SparkSession, source_dir: str, lag_days: int = 14) -> DataFrame:
    """Per accepted sales file: lines for orders more than ``lag_days`` older than the
    delivery date, and the largest lag.

    Order dates are parsed leniently here (an impossible date has no lag) so a
    report never fails on the data it is meant to describe.
    """
    parsed, decisions = decide_files(_lines(spark, source_dir))
    ok = decisions.where((F.col("kind") == "sales") & (F.col("status") == "loaded"))
    rows = D.typed_rows(parsed, "sales", keep=("file_name", "received_at"))
    lag = F.datediff(F.to_date("received_at"), R.int_date("sls_order_dt", strict=False))
    per = rows.groupBy("file_name").agg(F.count_if(lag > lag_days).alias("late_lines"),
                                        F.max(lag).alias("max_lag_days"))
    return (ok.join(per, "file_name", "left")
            .select("file_name", "received_at", "data_rows",
                    F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
                    F.col("max_lag_days").cast("int")))


def sales_incremental_append(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Append newly delivered sales files to bronze sales exactly once, in arrival order.

    Bronze sales starts as the sales extract.  Pending files (not yet in the
    ledger) are taken in (received_at, file_name) order, at most ``max_files``
    per run; the report lists every processed file with the bronze row count
    after it, so a rerun appends nothing and returns the same rows.
    """
    wh = warehouse or Warehouse.fresh(spark)
    if wh.location("bronze", "crm_sales_details") is None:
        wh.adopt("bronze", {"crm_sales_details": source_path(source_dir, "crm_sales_details")})
    lines = _lines(spark, source_dir).where(F.col("file_name").endswith("sales_details.csv"))
    parsed, decisions = decide_files(lines)
    if max_files is not None:
        done = wh.ledger("delivery", "crm_sales_details").select("file_name")
        nxt = (decisions.join(done, "file_name", "left_anti")
               .orderBy("received_at", "file_name").limit(max_files).select("file_name"))
        decisions = decisions.join(nxt, "file_name", "left_semi")
    append_accepted(wh, parsed, decisions, "sales")
    base_loc, base = wh.current_locations("bronze")["crm_sales_details"]
    if base is None:
        base = spark.read.parquet(base_loc).count()
    led = wh.ledger("delivery", "crm_sales_details")
    order = Window.orderBy(F.col("detail"), F.col("file_name")).rowsBetween(
        Window.unboundedPreceding, 0)
    # One row per processed file: the window runs over the ledger, not the data.
    return led.select(
        "file_name", "status", F.col("rows").alias("rows_appended"),
        (F.lit(base) + F.sum("rows").over(order)).cast("bigint").alias("total_rows_after"))


def customer_upsert(spark: SparkSession, source_dir: str,
                    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                    warehouse: Warehouse | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Merge delivered customer files into the cleaned customer table by customer id.

    The table starts as the cleaned CRM extract.  Each run cleans the rows of
    pending accepted customer files, unions them with the current table and
    keeps the latest record per id (a NULL create date ranking highest); the
    new table version and the ledger rows of the merged files are published in
    one commit, so a merged file is never merged again and a stopped run
    resumes from the next pending file.
    """
    wh = warehouse or Warehouse.fresh(spark)
    if wh.location("silver", "crm_cust_info") is None:
        first = S.clean_customers(read_source(spark, source_dir, "crm_cust_info"), load_ts)
        loc, rows, _ = wh.write_run("silver", "crm_cust_info", first)
        wh.commit([{"layer": "silver", "table_name": "crm_cust_info", "location": loc,
                    "rows": rows}])
    lines = _lines(spark, source_dir).where(F.col("file_name").endswith("cust_info.csv"))
    parsed, decisions = decide_files(lines)
    done = wh.ledger("merge", "crm_cust_info").select("file_name")
    pending = decisions.join(done, "file_name", "left_anti").orderBy("received_at", "file_name")
    if max_files is not None:
        pending = pending.limit(max_files)
    todo = pending.collect()
    if todo:
        accepted = [r["file_name"] for r in todo if r["status"] == "loaded"]
        current = wh.read("silver", "crm_cust_info")
        new_rows = D.typed_rows(parsed.where(F.col("file_name").isin(accepted)), "customers")
        cleaned = S.clean_customer_rows(new_rows, load_ts)
        merged = latest_per_key(current.unionByName(cleaned), "cst_id", "cst_create_date",
                                ties=["cst_key", "cst_firstname", "cst_lastname",
                                      "cst_marital_status", "cst_gndr"])
        loc, rows, _ = wh.write_run("silver", "crm_cust_info", merged)
        entries = [{"layer": "silver", "table_name": "crm_cust_info", "location": loc,
                    "rows": rows}]
        entries += [{"layer": "merge", "table_name": "crm_cust_info",
                     "file_name": r["file_name"],
                     "status": "merged" if r["status"] == "loaded" else "rejected",
                     "rows": int(r["loaded_rows"])} for r in todo]
        wh.commit(entries)
    return wh.read("silver", "crm_cust_info")


# Reference SQL (DuckDB) ---------------------------------------------------------------
# The delivered lines are split independently of the Spark parser: commas inside
# double-quoted sections are masked, the line is split on the remaining commas,
# and each field is unquoted (a bare empty field is NULL, "" an empty string).

def _field(i: int) -> str:
    return f"raw[{i}]"


def _bad_int(i: int, sql_type: str) -> str:
    v = _field(i)
    return (f"({v} IS NOT NULL AND (NOT regexp_full_match({v}, '[+-]?[0-9]+') "
            f"OR try_cast({v} AS {sql_type}) IS NULL))")


def _bad_date(i: int) -> str:
    v = _field(i)
    return (f"({v} IS NOT NULL AND (NOT regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"OR try_strptime({v}, '%Y-%m-%d') IS NULL))")


def _long(i: int) -> str:
    return f"coalesce(length({_field(i)}), 0) > 50"


_CUSTOMER_CHECK = (
    "CASE WHEN n <> 7 THEN 'field_count' "
    f"WHEN {_bad_int(1, 'BIGINT')} OR {_bad_date(7)} THEN 'bad_value' "
    f"WHEN {' OR '.join(_long(i) for i in (2, 3, 4, 5, 6))} THEN 'too_long' END")
_SALES_CHECK = (
    "CASE WHEN n <> 9 THEN 'field_count' "
    f"WHEN {_bad_int(3, 'BIGINT')} OR "
    + " OR ".join(_bad_int(i, "INTEGER") for i in range(4, 10))
    + " THEN 'bad_value' "
    f"WHEN {_long(1)} OR {_long(2)} THEN 'too_long' END")

PARSED_LINES_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN suffix(file_name, 'cust_info.csv') THEN 'customers'
              WHEN suffix(file_name, 'sales_details.csv') THEN 'sales' END AS kind,
         regexp_replace(line, '\\r$', '') AS t
  FROM source_lines WHERE line_no > 1
), s AS (
  SELECT *,
    CASE WHEN (length(t) - length(replace(t, '"', ''))) % 2 = 0
         THEN length(regexp_replace(t, '"[^"]*"', '', 'g'))
              - length(replace(regexp_replace(t, '"[^"]*"', '', 'g'), ',', '')) + 1
         ELSE -1 END AS n,
    list_transform(
      string_split(array_to_string(list_transform(string_split(t, '"'),
        lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'), ','),
      lambda f: CASE WHEN f = '' THEN NULL
                WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(replace(substr(f, 2, length(f) - 2), chr(1), ','), '""', '"')
                ELSE replace(f, chr(1), ',') END) AS raw
  FROM l
)
SELECT file_name, line_no, received_at, line, kind, raw,
       CASE kind WHEN 'customers' THEN {_CUSTOMER_CHECK} WHEN 'sales' THEN {_SALES_CHECK} END
         AS reason
FROM s
"""

FILE_DECISIONS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
files AS (SELECT DISTINCT file_name FROM source_lines),
agg AS (SELECT file_name, count(*) AS data_rows, count(reason) AS failing FROM p GROUP BY 1)
SELECT f.file_name,
       CASE WHEN suffix(f.file_name, 'cust_info.csv') THEN 'customers'
            WHEN suffix(f.file_name, 'sales_details.csv') THEN 'sales' END AS kind,
       CASE WHEN coalesce(a.failing, 0) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       coalesce(a.data_rows, 0) AS data_rows,
       CASE WHEN coalesce(a.failing, 0) > 0 THEN 0 ELSE coalesce(a.data_rows, 0) END AS loaded_rows
FROM files f LEFT JOIN agg a ON f.file_name = a.file_name
"""

EXTRACT_CSV_INGEST_SQL = FILE_DECISIONS_SQL

DELIVERY_QUARANTINE_SQL = f"""
SELECT file_name, line_no, reason, line FROM ({PARSED_LINES_SQL}) p WHERE reason IS NOT NULL
"""

EXTRACT_LOAD_CHECK_SQL = f"""
WITH d AS ({FILE_DECISIONS_SQL}),
h AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                        lambda x: lower(trim(x))) AS names
  FROM source_lines WHERE line_no = 1
)
SELECT d.file_name, d.data_rows AS source_rows, d.loaded_rows,
       coalesce(h.names = CASE d.kind
         WHEN 'customers' THEN ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname',
                                'cst_marital_status', 'cst_gndr', 'cst_create_date']
         WHEN 'sales' THEN ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt',
                            'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity',
                            'sls_price'] END, false) AS header_matches,
       d.data_rows = d.loaded_rows AS counts_match
FROM d LEFT JOIN h ON d.file_name = h.file_name
"""

# Order date of an accepted sales line, parsed leniently (an impossible date is NULL).
_ORDER_DATE_SQL = ("CASE WHEN length(raw[4]) = 8 "
                   "THEN CAST(try_strptime(raw[4], '%Y%m%d') AS DATE) END")

LATE_ARRIVAL_REPORT_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
d AS ({FILE_DECISIONS_SQL}),
lag AS (
  SELECT file_name, date_diff('day', {_ORDER_DATE_SQL}, CAST(received_at AS DATE)) AS lag
  FROM p WHERE kind = 'sales'
)
SELECT d.file_name, max(p.received_at) AS received_at, d.data_rows,
       (SELECT count(*) FROM lag WHERE lag.file_name = d.file_name AND lag.lag > 14) AS late_lines,
       CAST((SELECT max(lag) FROM lag WHERE lag.file_name = d.file_name) AS INTEGER) AS max_lag_days
FROM d JOIN p ON p.file_name = d.file_name
WHERE d.kind = 'sales' AND d.status = 'loaded'
GROUP BY d.file_name, d.data_rows
"""

SALES_INCREMENTAL_APPEND_SQL = f"""
WITH d AS ({FILE_DECISIONS_SQL}),
r AS (SELECT file_name, max(received_at) AS rcv FROM source_lines GROUP BY 1)
SELECT d.file_name, CASE WHEN d.status = 'loaded' THEN 'appended' ELSE 'rejected' END AS status,
       d.loaded_rows AS rows_appended,
       CAST((SELECT count(*) FROM crm_sales_details)
            + sum(d.loaded_rows) OVER (ORDER BY r.rcv, d.file_name) AS BIGINT) AS total_rows_after
FROM d JOIN r ON d.file_name = r.file_name
WHERE d.kind = 'sales'
"""
