"""Warehouse storage: layered Parquet tables published through a commit log.

Every write of a table goes to a new run folder (``<root>/<layer>/<table>/run=<id>``)
that no reader looks at yet.  Publishing appends rows to the commit log
(``<root>/_commits``), one JSON file per commit written by a single Spark job,
so a commit naming six tables appears whole or not at all.  Readers resolve
each table to the location of its newest commit.  A failed load therefore
leaves the previous rows readable, a rerun simply writes another run folder,
and nothing is ever overwritten in place.

Delivered files appended to a bronze table go to a ``deliveries`` folder
partitioned by file; a file's partition is (re)written whole and becomes
visible only once its ledger row is committed, so a file is never seen twice
or in part.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.session import scratch_dir

COMMIT_DDL = ("commit_id STRING, seq BIGINT, committed_at TIMESTAMP, layer STRING, "
              "table_name STRING, location STRING, rows BIGINT, "
              "file_name STRING, status STRING, detail STRING, elapsed_ms BIGINT")
COMMIT_COLUMNS = [column.split(" ")[0] for column in COMMIT_DDL.split(", ")]
# Layers whose tables also hold the rows of delivered files.
DELIVERED_LAYERS = ("bronze", "fact")


def file_key(file_name: str) -> str:
    """A partition-safe key of its own for each delivered file name."""
    digest = hashlib.sha256(file_name.encode()).hexdigest()[:16]
    return re.sub(r"[^A-Za-z0-9_.-]", "_", file_name) + "-" + digest


def file_key_col(col):
    """:func:`file_key` as a column."""
    return F.concat(F.regexp_replace(col, r"[^A-Za-z0-9_.-]", "_"), F.lit("-"),
                    F.left(F.sha2(col, 256), F.lit(16)))


class Warehouse:
    """Layered tables below ``root`` with an append-only commit log.

    Its tables answer SQL as ``<catalog_prefix>bronze.*`` and so on; with None as prefix
    they have no SQL names, for loads that only measure or check.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        # Run folders of this object; only these may be removed again.
        self._made: set[str] = set()
        # A fresh warehouse has no log yet; an existing root may have one.
        self._may_have_commits = True
        # Commit rows read or written by this process (the log is append-only,
        # so the cache only ever grows); None until the log is first read.
        self._cache: list[tuple] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse",
              catalog_prefix: str | None = "") -> "Warehouse":
        """A new, empty warehouse below the session's checkpoint folder."""
        wh = cls(spark, scratch_dir(spark, purpose), catalog_prefix)
        wh._may_have_commits = False
        wh._cache = []
        return wh

    # Paths -----------------------------------------------------------------------------
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def new_run_dir(self, layer: str, table: str) -> str:
        location = f"{self.table_dir(layer, table)}/run={uuid.uuid4().hex}"
        self._made.add(location)
        return location

    def deliveries_dir(self, table: str, layer: str = "bronze") -> str:
        return f"{self.table_dir(layer, table)}/deliveries"

    @property
    def commit_dir(self) -> str:
        return f"{self.root}/_commits"

    # Writes ----------------------------------------------------------------------------
    def write_run(self, layer: str, table: str, df: DataFrame) -> tuple[str, int, int]:
        """Write ``df`` to a new run folder; return (location, rows, elapsed ms).

        The row count is observed on the write itself, not by a second scan.
        """
        location = self.new_run_dir(layer, table)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        start = time.perf_counter()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(location)
        elapsed = int(round((time.perf_counter() - start) * 1000))
        return location, int(obs.get["rows"]), elapsed

    def write_runs(self, layer: str, frames: dict[str, DataFrame],
                   parallelism: int = 4) -> dict[str, tuple[str, int, int]]:
        """Write several tables' run folders concurrently (independent Spark jobs
        submitted from a small thread pool); return table -> (location, rows, ms).

        Nothing is published; the caller commits the results in one step, so a
        failure of any write leaves every table's previous run current.
        """
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {t: pool.submit(self.write_run, layer, t, df) for t, df in frames.items()}
            return {t: f.result() for t, f in futures.items()}

    def commit(self, entries: Iterable[dict]) -> str:
        """Append one commit (all ``entries`` at once) to the log and return its id."""
        commit_id = uuid.uuid4().hex
        seq = time.time_ns()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        stamp = {"commit_id": commit_id, "seq": seq, "committed_at": now}
        rows = [tuple({**e, **stamp}.get(name) for name in COMMIT_COLUMNS) for e in entries]
        if not rows:
            return commit_id
        (self.spark.createDataFrame(rows, COMMIT_DDL).coalesce(1)
         .write.mode("append").json(self.commit_dir))
        self._may_have_commits = True
        if self._cache is not None:
            self._cache.extend(rows)
        return commit_id

    def remove_runs(self, locations: Iterable[str]) -> list[str]:
        """Delete run folders that this object wrote; returns the others, which stay.

        Folders of earlier processes are for the operator of the storage to delete.
        """
        left = []
        for location in sorted(set(locations)):
            if location in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(location)
            else:
                left.append(location)
        return left

    # Reads -----------------------------------------------------------------------------
    def _rows(self) -> list[tuple]:
        """The commit log's rows (metadata: one row per published table or file)."""
        if self._cache is None:
            self._cache = []
            if self._may_have_commits:
                try:
                    log = self.spark.read.schema(COMMIT_DDL).json(self.commit_dir)
                    self._cache = [tuple(r) for r in log.collect()]
                except AnalysisException:
                    pass
        return self._cache

    def entries(self) -> list[dict]:
        """The commit log's rows by column name."""
        return [dict(zip(COMMIT_COLUMNS, r)) for r in self._rows()]

    def commits(self) -> DataFrame:
        """The commit log as a DataFrame."""
        return self.spark.createDataFrame(self._rows(), COMMIT_DDL)

    def refresh(self) -> None:
        """Forget cached commits so the next read sees other writers' commits."""
        self._cache = None

    def current_locations(self, layer: str) -> dict[str, tuple[str, int]]:
        """Table -> (location, rows) of the newest commit of each table of ``layer``.

        Resolved from the commit log's rows, which are metadata (one row per
        published table), without a Spark job.
        """
        best: dict[str, dict] = {}
        for e in self.entries():
            if e["layer"] == layer and e["location"] is not None:
                t = e["table_name"]
                if t not in best or e["seq"] > best[t]["seq"]:
                    best[t] = e
        return {t: (e["location"], e["rows"]) for t, e in best.items()}

    def stored_runs(self) -> set[str]:
        """Run folders that were logged or written by this object and not removed, current or not."""
        logged = {e["location"] for e in self.entries() if (e["location"] or "").startswith(f"{self.root}/")}
        removed = {e["detail"] for e in self.entries() if e["layer"] == "_removed"}
        return (logged - removed) | self._made

    def location(self, layer: str, table: str) -> str | None:
        found = self.current_locations(layer).get(table)
        return found[0] if found else None

    def ledger_rows(self, layer: str, table: str) -> list[dict]:
        """Committed per-file entries of a ledger, the newest per file."""
        best: dict[str, dict] = {}
        for e in self.entries():
            if e["layer"] == layer and e["table_name"] == table and e["file_name"] is not None:
                if e["file_name"] not in best or e["seq"] > best[e["file_name"]]["seq"]:
                    best[e["file_name"]] = e
        return list(best.values())

    def ledger(self, layer: str, table: str) -> DataFrame:
        """Committed per-file entries of a ledger as a DataFrame (one row per file)."""
        return self.spark.createDataFrame(
            [tuple(e[n] for n in COMMIT_COLUMNS) for e in self.ledger_rows(layer, table)], COMMIT_DDL)

    def read(self, layer: str, table: str, with_deliveries: bool = True) -> DataFrame:
        """The published rows of a table, with those of its committed delivered files."""
        loc = self.location(layer, table)
        if loc is None:
            raise LookupError(f"{layer}.{table} has not been published in {self.root}")
        df = self.spark.read.parquet(loc)
        if layer in DELIVERED_LAYERS and with_deliveries:
            extra = self.delivered(table, layer)
            if extra is not None:
                df = df.unionByName(extra.select(*df.columns))
        return df

    def delivered(self, table: str, layer: str = "bronze") -> DataFrame | None:
        """Rows of the committed delivered files, with ``file_name`` and ``received_at`` of
        their file; None if there are none."""
        done = [(file_key(e["file_name"]), e["file_name"], e["detail"])
                for e in self.ledger_rows("delivery", table) if e["status"] == "appended" and e["rows"]]
        if not done:
            return None
        files = self.spark.createDataFrame(done, "_file STRING, file_name STRING, _received STRING")
        return (self.spark.read.parquet(self.deliveries_dir(table, layer)).join(files, "_file")
                .withColumn("received_at", F.col("_received").try_cast("timestamp_ntz")).drop("_file", "_received"))

    def adopt(self, layer: str, tables: dict[str, str]) -> None:
        """Publish existing Parquet locations as tables of ``layer`` (no copy, no scan;
        their row counts are left unknown)."""
        self.commit([{"layer": layer, "table_name": t, "location": loc, "rows": None}
                     for t, loc in tables.items()])

    # Delivered files -------------------------------------------------------------------
    def write_deliveries(self, table: str, rows: DataFrame, layer: str = "bronze") -> None:
        """(Re)write the partitions of the delivered files present in ``rows``.

        ``rows`` carries a ``_file`` column (see :func:`file_key_col`).  Only the
        partitions of those files are replaced, so writing a file again after a
        stop leaves exactly one copy of its rows.
        """
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_file").parquet(self.deliveries_dir(table, layer)))
