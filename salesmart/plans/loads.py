"""Load jobs: bronze load, silver load, gold publish and the full refresh.

All three layers are full refreshes.  Each table is written to a fresh run
folder and published through the warehouse commit log (see
:mod:`salesmart.plans.warehouse`): bronze per table, silver as one commit of
all six tables and the dimensions that follow them, a full refresh as one commit
of all layers.  Published tables answer SQL as ``bronze.*``, ``silver.*`` and
``gold.*``.  Every job returns a small run report.
"""

from __future__ import annotations

import datetime as _dt
import re
import time
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.params import DEFAULT_AS_OF, DEFAULT_LOAD_TS
from salesmart.plans import gold as G
from salesmart.plans import silver as S
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import SOURCE_TABLES, column_names, SILVER_DDL
from salesmart.sources.csv_files import read_extract
from salesmart.sources.tables import source_path

BRONZE_REPORT_DDL = "table_name STRING, status STRING, rows_loaded BIGINT, seconds DOUBLE"
SILVER_REPORT_DDL = "table_name STRING, rows_written BIGINT, elapsed_ms BIGINT"


def default_manifest(source_dir: str) -> list[tuple[str, str]]:
    """Manifest naming the source table of the same name as each bronze table's extract."""
    return [(t, source_path(source_dir, t)) for t in SOURCE_TABLES]


def _missing(exc: Exception) -> bool:
    return isinstance(exc, AnalysisException) and "PATH_NOT_FOUND" in str(exc)


def write_bronze(wh: Warehouse, manifest: Sequence[tuple[str, str | Sequence[str]]]) -> tuple[list[dict], list[dict]]:
    """Write each manifest entry's extract to a new run folder, in order.

    Returns one report row per entry and the log entries that publish what was written.
    """
    report, staged = [], []
    failed = False
    for table, path in manifest:
        if failed:
            report.append({"table_name": table, "status": "not_run", "rows": 0, "seconds": 0.0})
            continue
        start = time.perf_counter()
        try:
            df = read_extract(wh.spark, path, table)
            location, rows, elapsed = wh.write_run("bronze", table, df)
        except Exception as exc:
            seconds = time.perf_counter() - start
            status = "skipped" if _missing(exc) else "failed"
            failed = status == "failed"
            report.append({"table_name": table, "status": status, "rows": 0,
                           "seconds": seconds, "error": str(exc)})
            # The reason stays in the commit log; nothing is published.
            wh.commit([{"layer": "_problem", "table_name": table, "status": status, "detail": str(exc)}])
            continue
        staged.append(log_entry("bronze", table, location, rows, elapsed))
        report.append({"table_name": table, "status": "loaded", "rows": rows,
                       "seconds": time.perf_counter() - start})
    return report, staged


def load_bronze(wh: Warehouse, manifest: Sequence[tuple[str, str | Sequence[str]]]) -> list[dict]:
    """Load each manifest entry into its bronze table by full refresh, in order.

    A missing extract is skipped and its table keeps its previous rows; a
    value that does not fit its type fails that entry, which keeps its
    previous rows, and the remaining entries are not run.  The tables that
    loaded are published together in one commit when the run ends (a stop
    before that leaves every table on its previous rows, and rerunning the
    full refresh loads them again).
    """
    start = time.perf_counter()
    report, staged = write_bronze(wh, manifest)
    publish(wh, staged and [*staged, _total("bronze", staged, start)])
    return report


def load_with_totals(wh: Warehouse, manifest: Sequence[tuple[str, str | Sequence[str]]]) -> DataFrame:
    """Load bronze and report each table's rows, NULLs, empty texts and seconds, and their totals.

    The last row, ``TOTAL``, is ``loaded`` only if every table is; counts of tables that
    did not load are 0.
    """
    start = time.perf_counter()
    report = load_bronze(wh, manifest)
    rows = []
    for entry in report:
        nulls = empty = 0
        if entry["rows"]:
            df = wh.read("bronze", entry["table_name"], with_deliveries=False)
            texts = [name for name, kind in df.dtypes if kind == "string"]
            nulls, empty = df.agg(sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)),
                                  sum((F.count_if(F.col(c) == "") for c in texts), F.lit(0))).first()
        rows.append((entry["table_name"], entry["status"], int(entry["rows"]), nulls, empty, entry["seconds"]))
    whole = "loaded" if all(entry["status"] == "loaded" for entry in report) else "failed"
    rows.append(("TOTAL", whole, *[sum(row[i] for row in rows) for i in (2, 3, 4)], time.perf_counter() - start))
    return wh.spark.createDataFrame(rows, "table_name STRING, status STRING, rows_loaded BIGINT, "
                                          "null_values BIGINT, empty_texts BIGINT, seconds DOUBLE")


def log_entry(layer: str, table: str, location: str, rows: int, elapsed: int) -> dict:
    return {"layer": layer, "table_name": table, "location": location, "rows": rows, "elapsed_ms": elapsed}


def _total(layer: str, entries: Sequence[dict], start: float) -> dict:
    """Log entry with a layer's rows and the time since ``start``."""
    return {"layer": "_total", "table_name": layer, "rows": sum(e["rows"] for e in entries),
            "elapsed_ms": int(round((time.perf_counter() - start) * 1000))}


def reader_of(wh: Warehouse, entries: Sequence[dict], layer: str) -> Callable[[str], DataFrame]:
    """Reads tables of ``layer`` that were written but need not be published yet."""
    locations = {e["table_name"]: e["location"] for e in entries if e["layer"] == layer}
    return lambda table: wh.spark.read.parquet(locations[table])


def write_silver(wh: Warehouse, bronze: Callable[[str], DataFrame], as_of: _dt.date,
                 load_ts: _dt.datetime) -> list[dict]:
    """Clean all six tables into new run folders (concurrently); returns their log entries."""
    frames = {}
    for table, (source, clean) in S.SILVER_STEPS.items():
        frames[table] = clean(bronze(source), as_of, load_ts).select(*column_names(SILVER_DDL[table]))
    written = wh.write_runs("silver", frames)
    return [log_entry("silver", table, *written[table]) for table in frames]


def write_dimensions(wh: Warehouse, silver: Callable[[str], DataFrame]) -> list[dict]:
    """Number both dimensions and write them to new run folders; returns their log entries.

    They are materialised because their surrogate keys must be the same on every read.
    """
    model = G.GoldModel(lambda name: silver(_SILVER_TABLES[name]))
    return [log_entry("gold", name, *wh.write_run("gold", name, df))
            for name, df in (("dim_customers", model.dim_customers()), ("dim_products", model.dim_products()))]


def load_silver(wh: Warehouse, as_of: _dt.date = DEFAULT_AS_OF,
                load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> list[dict]:
    """Rebuild all six silver tables from the current bronze, publishing all or none.

    Every row carries the same ``load_ts``.  Nothing is published before all six
    tables are written, so a failure leaves the previous silver tables readable. Gold
    objects that were published before are rebuilt from the new rows in the same commit.
    """
    start = time.perf_counter()
    entries = write_silver(wh, lambda table: wh.read("bronze", table), as_of, load_ts)
    total = _total("silver", entries, start)
    dimensions = []
    if wh.current_locations("gold"):
        dimensions = write_dimensions(wh, reader_of(wh, entries, "silver"))
    publish(wh, [*entries, *dimensions, total])
    return [{"table_name": e["table_name"], "rows": e["rows"], "elapsed_ms": e["elapsed_ms"]} for e in entries]


# Model table -> silver table of the warehouse.
_SILVER_TABLES = {"customers": "crm_cust_info", "products": "crm_prd_info",
                  "sales": "crm_sales_details", "demographics": "erp_cust_az12",
                  "locations": "erp_loc_a101", "categories": "erp_px_cat_g1v2"}
LAYERS = ("bronze", "silver", "gold")
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")


def _db(wh: Warehouse, layer: str) -> str:
    return f"{wh.catalog_prefix}{layer}"


def create_layers(wh: Warehouse) -> None:
    """Create the bronze, silver and gold namespaces in the session catalog."""
    for layer in LAYERS:
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_db(wh, layer)} "
                     f"LOCATION '{wh.root}/_catalog/{layer}'")


def _named_warehouse(wh: Warehouse) -> str | None:
    """Root of the warehouse that the SQL names belong to."""
    about = dict(wh.spark.sql(f"DESCRIBE DATABASE EXTENDED {_db(wh, 'bronze')}").collect())
    found = re.search(r"\(warehouse,(.*?)\)", about.get("Properties") or "")
    return found and found[1]


def drop_names(wh: Warehouse) -> None:
    """Take all bronze, silver and gold names out of the catalog; the tables' files stay."""
    wh.spark.sql(f"DROP VIEW IF EXISTS {_db(wh, 'gold')}.fact_sales")
    for layer in reversed(LAYERS):
        for table in wh.spark.sql(f"SHOW TABLES IN {_db(wh, layer)}").collect():
            if not table.isTemporary:
                wh.spark.sql(f"DROP TABLE IF EXISTS {_db(wh, layer)}.{table.tableName}")


def register_table(wh: Warehouse, layer: str, table: str, location: str) -> None:
    """Point catalog table ``<layer>.<table>`` at ``location`` (create or re-point)."""
    name = f"{_db(wh, layer)}.{table}"
    if wh.spark.catalog.tableExists(name):
        wh.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        wh.spark.sql(f"REFRESH TABLE {name}")
    else:
        wh.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def _fact_view_sql(silver: str, gold: str) -> str:
    """The fact over the current silver sales, by the column mapping the fact job uses."""
    columns = ", ".join(f"{source} AS {name}" for name, source in G.FACT_SOURCES.items())
    return (f"CREATE OR REPLACE VIEW {gold}.fact_sales AS SELECT {columns} "
            f"FROM {silver}.crm_sales_details "
            f"LEFT JOIN {gold}.dim_products ON product_number = sls_prd_key "
            f"LEFT JOIN {gold}.dim_customers ON customer_id = sls_cust_id")


def publish(wh: Warehouse, entries: Sequence[dict]) -> None:
    """Publish written tables in one commit, then point their SQL names at them.

    A bronze name shows the table's extract; rows of delivered files are read through
    the warehouse.
    """
    if entries:
        wh.commit(entries)
        name_tables(wh, {e["layer"] for e in entries})


def name_tables(wh: Warehouse, layers: Collection[str] = LAYERS) -> None:
    """Point the SQL names of ``layers`` at the published tables.

    All names belong to one warehouse: where they belonged to another one, or all layers
    change, the old names go before the first new one comes, so no query mixes two loads.
    The fact is a view over the silver sales and the dimensions, so it is recomputed
    whenever it is read.
    """
    if wh.catalog_prefix is None:
        return
    create_layers(wh)
    taken_over = _named_warehouse(wh) != wh.root
    if taken_over or set(LAYERS) <= set(layers):
        drop_names(wh)
        layers = LAYERS
    for layer in LAYERS:
        if layer in layers:
            for table, (location, _) in wh.current_locations(layer).items():
                register_table(wh, layer, table, location)
    if "gold" in layers and wh.current_locations("gold"):
        wh.spark.sql(_fact_view_sql(_db(wh, "silver"), _db(wh, "gold")))
    if taken_over:
        wh.spark.sql(f"ALTER DATABASE {_db(wh, 'bronze')} SET DBPROPERTIES ('warehouse' = '{wh.root}')")


def publish_gold(wh: Warehouse) -> list[dict]:
    """Publish ``dim_customers``, ``dim_products`` and ``fact_sales`` for SQL.

    Publishing again re-points the same names.
    """
    publish(wh, write_dimensions(wh, lambda table: wh.read("silver", table)))
    report = []
    for name in GOLD_OBJECTS:
        df = wh.spark.table(f"{_db(wh, 'gold')}.{name}")
        report.append({"object_name": name, "row_count": df.count(),
                       "column_count": len(df.columns)})
    return report


def table_catalog(wh: Warehouse) -> DataFrame:
    """One row per column of every bronze, silver and gold object that SQL can name.

    Types and row counts are those that a query of the name returns.
    """
    rows = []
    for layer in LAYERS:
        for table in sorted(t.name for t in wh.spark.catalog.listTables(_db(wh, layer)) if not t.isTemporary):
            df = wh.spark.table(f"{_db(wh, layer)}.{table}")
            count = df.count()
            rows += [(layer, table.lower(), name.lower(), position, kind, count)
                     for position, (name, kind) in enumerate(df.dtypes, 1)]
    return wh.spark.createDataFrame(rows, "layer STRING, table_name STRING, column_name STRING, "
                                          "position INT, data_type STRING, row_count BIGINT")


# Jobs ---------------------------------------------------------------------------------

def bronze_load(spark: SparkSession, source_dir: str,
                manifest: Sequence[tuple[str, str | Sequence[str]]] | None = None,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Load the manifest's extracts into bronze; one status row per entry."""
    wh = warehouse or Warehouse.fresh(spark)
    report = load_bronze(wh, manifest or default_manifest(source_dir))
    return spark.createDataFrame(
        [(r["table_name"], r["status"], int(r["rows"]), float(r["seconds"])) for r in report],
        BRONZE_REPORT_DDL)


def _bronze_from_sources(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = Warehouse.fresh(spark)
    wh.adopt("bronze", {t: source_path(source_dir, t) for t in SOURCE_TABLES})
    return wh


def silver_load(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh silver from bronze (the source tables unless a warehouse is given)."""
    wh = warehouse or _bronze_from_sources(spark, source_dir)
    report = load_silver(wh, as_of, load_ts)
    return spark.createDataFrame(
        [(r["table_name"], r["rows"], r["elapsed_ms"]) for r in report], SILVER_REPORT_DDL)


def gold_publish(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                 load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Load silver from the source tables, then publish the gold objects."""
    wh = warehouse or _bronze_from_sources(spark, source_dir)
    if not wh.current_locations("silver"):
        load_silver(wh, as_of, load_ts)
    report = publish_gold(wh)
    return spark.createDataFrame(
        [(r["object_name"], r["row_count"], r["column_count"]) for r in report],
        "object_name STRING, row_count BIGINT, column_count INT")


def _refresh_progress(wh: Warehouse, refresh_id: str | None) -> tuple[str, list[dict]]:
    """A refresh's id and log entries: the named one, else the newest if it did not finish."""
    log = [e for e in wh.entries() if e["layer"].startswith("_refresh")]
    if refresh_id is None and log:
        newest = max(log, key=lambda e: e["seq"])["file_name"]
        if not any(e["file_name"] == newest and e["status"] == "finished" for e in log):
            refresh_id = newest
    refresh_id = refresh_id or uuid.uuid4().hex
    return refresh_id, [e for e in log if e["file_name"] == refresh_id]


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                      load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                      warehouse: Warehouse | None = None, refresh_id: str | None = None,
                      stop_after: str | None = None,
                      manifest: Sequence[tuple[str, str | Sequence[str]]] | None = None) -> DataFrame:
    """Full refresh from the extracts through bronze and silver to gold.

    Each stage writes its layer's tables and notes them, with rows and times, in the
    commit log; readers keep the previous refresh until all layers are published in
    one commit at the end. Without an id the newest refresh is resumed after its last
    noted stage if it did not finish; otherwise a new one starts. ``stop_after`` ends
    the run after the named stage (to resume later). ``manifest`` names the extract of
    each bronze table (CSV or Parquet); by default the source tables of ``source_dir``.
    Returns the rows of every table written so far; read it before the next refresh.
    """
    wh = warehouse or Warehouse.fresh(spark)
    refresh_id, progress = _refresh_progress(wh, refresh_id)
    entries = [{**e, "layer": e["layer"].removeprefix("_refresh_"), "file_name": None}
               for e in progress if e["location"]]
    for stage in LAYERS:
        if not any(e["layer"] == stage for e in entries):
            if stage == "bronze":
                report, written = write_bronze(wh, manifest or default_manifest(source_dir))
                bad = [r for r in report if r["status"] != "loaded"]
                if bad:
                    raise RuntimeError(f"bronze load incomplete: {bad}")
            elif stage == "silver":
                written = write_silver(wh, reader_of(wh, entries, "bronze"), as_of, load_ts)
            else:
                written = write_dimensions(wh, reader_of(wh, entries, "silver"))
            wh.commit([{**e, "layer": f"_refresh_{stage}", "file_name": refresh_id} for e in written])
            entries += written
        if stage == stop_after:
            break
    rows = [(e["layer"], e["table_name"], int(e["rows"])) for e in entries]
    if stop_after in (None, "gold"):
        done = {e["status"] for e in progress}
        if "published" not in done:
            wh.commit([*entries, {"layer": "_refresh", "file_name": refresh_id, "status": "published"}])
        if "finished" not in done:
            name_tables(wh)
            wh.commit([{"layer": "_refresh", "file_name": refresh_id, "status": "finished"}])
        # Counting the view joins all sales, so it waits until the report is read.
        fact = spark.table(f"{_db(wh, 'gold')}.fact_sales").agg(F.count("*").alias("row_count"))
        report = spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")
        return report.unionByName(fact.select(F.lit("gold").alias("layer"), F.lit("fact_sales").alias("table_name"), "row_count"))
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")


def warehouse_catalog(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                      load_ts: _dt.datetime = DEFAULT_LOAD_TS,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the warehouse and list the columns of every table that SQL can name."""
    wh = warehouse or Warehouse.fresh(spark)
    warehouse_refresh(spark, source_dir, as_of, load_ts, warehouse=wh)
    return table_catalog(wh)


def load_metrics(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                 load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rows written and wall-clock milliseconds per table and per layer for a bronze
    load followed by a silver load. The SQL names stay as they are."""
    wh = Warehouse.fresh(spark, catalog_prefix=None)
    start = time.perf_counter()
    bronze = load_bronze(wh, default_manifest(source_dir))
    bronze_ms = int(round((time.perf_counter() - start) * 1000))
    start = time.perf_counter()
    silver = load_silver(wh, as_of, load_ts)
    silver_ms = int(round((time.perf_counter() - start) * 1000))
    rows = [("bronze", r["table_name"], int(r["rows"]), int(round(r["seconds"] * 1000)))
            for r in bronze]
    rows.append(("bronze", "TOTAL", sum(int(r["rows"]) for r in bronze),
                 max([bronze_ms] + [x[3] for x in rows])))
    srows = [("silver", r["table_name"], r["rows"], r["elapsed_ms"]) for r in silver]
    srows.append(("silver", "TOTAL", sum(r["rows"] for r in silver),
                  max([silver_ms] + [x[3] for x in srows])))
    return spark.createDataFrame(rows + srows,
                                 "layer STRING, table_name STRING, rows_written BIGINT, "
                                 "elapsed_ms BIGINT")


def check_load_complete(wh: Warehouse, manifest: Sequence[tuple[str, str | Sequence[str]]]) -> DataFrame:
    """Compare each extract with its published bronze table: rows and schema.

    One aggregate per side (row counts) and a schema comparison of the declared
    extract schema with the table's schema; a table that was not published
    shows NULL bronze rows.
    """
    rows = []
    for table, path in manifest:
        try:
            src = read_extract(wh.spark, path, table)
            src_rows, src_schema = src.count(), src.schema
        except Exception:
            src_rows, src_schema = None, None
        loc = wh.location("bronze", table)
        if loc is None:
            rows.append((table, src_rows, None, False, False))
            continue
        bronze = wh.read("bronze", table)
        b_rows = bronze.count()
        same_schema = src_schema is not None and [
            (f.name, f.dataType.simpleString()) for f in src_schema.fields] == [
            (f.name, f.dataType.simpleString()) for f in bronze.schema.fields]
        rows.append((table, src_rows, b_rows, same_schema,
                     same_schema and src_rows is not None and src_rows == b_rows))
    return wh.spark.createDataFrame(
        rows, "table_name STRING, source_rows BIGINT, bronze_rows BIGINT, "
              "schema_matches BOOLEAN, complete BOOLEAN")


def bronze_load_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze from the source extracts, then check every table is complete.

    The SQL names stay as they are.
    """
    wh = Warehouse.fresh(spark, catalog_prefix=None)
    manifest = default_manifest(source_dir)
    load_bronze(wh, manifest)
    return check_load_complete(wh, manifest)
