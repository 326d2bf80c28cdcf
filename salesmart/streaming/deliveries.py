"""Structured Streaming ingest of delivered CSV lines.

Delivered lines are read as a file stream.  Each micro-batch is staged
durably (per batch, per file), then every file known to be complete is
decided by the same rules as the batch ingest: all lines of a file share its
``received_at``, so a file is complete once a later ``received_at`` has been
seen, or when the input ends.  Accepted rows go to their bronze tables and,
optionally, into running daily sales totals.  The decisions, the totals
version and nothing else are published in one warehouse commit, so a restart
(from the stream's checkpoint) never decides a file twice and the totals do
not depend on where micro-batches were cut.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import functions as R
from salesmart.plans import deliveries as V
from salesmart.plans.warehouse import Warehouse, file_key_col
from salesmart.sources import deliveries as D

LINES_DDL = "file_name STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, line STRING"
DAILY_DDL = ("order_date DATE, on_time_lines BIGINT, sales_amount BIGINT, quantity BIGINT, "
             "late_lines BIGINT")


class DeliveryStream:
    """foreachBatch processor deciding complete files exactly once."""

    def __init__(self, wh: Warehouse, daily_totals: bool = False,
                 allowed_lateness_days: int = 30):
        self.wh = wh
        self.spark = wh.spark
        self.daily_totals = daily_totals
        self.allowed_lateness_days = allowed_lateness_days

    @property
    def staging_dir(self) -> str:
        return f"{self.wh.root}/stream/staging"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.wh.root}/stream/_checkpoint"

    @property
    def summary_dir(self) -> str:
        return f"{self.wh.root}/stream/files"

    def _read(self, path: str, ddl: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(ddl).option("basePath", path).parquet(path)
        except AnalysisException:
            return None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch and a per-file summary of it (a replayed batch
        overwrites its own folders), then decide the files it completed."""
        staged = batch.withColumn("_file", file_key_col(F.col("file_name")))
        (staged.write.mode("overwrite").partitionBy("_file")
         .parquet(f"{self.staging_dir}/batch={batch_id}"))
        (staged.groupBy("file_name", "_file").agg(F.max("received_at").alias("rcv"))
         .write.mode("overwrite").parquet(f"{self.summary_dir}/batch={batch_id}"))
        self.decide(final=False)

    def decide(self, final: bool) -> None:
        """Decide every complete, undecided file; with ``final`` every undecided file.

        Completeness is judged from the per-batch file summaries (one row per
        file per batch), so the staged lines are read only for the files being
        decided, through partition pruning on the file key.
        """
        summaries = self._read(self.summary_dir,
                               "file_name STRING, _file STRING, rcv TIMESTAMP_NTZ, batch BIGINT")
        staged = self._read(self.staging_dir, LINES_DDL + ", batch BIGINT, _file STRING")
        if summaries is None or staged is None:
            return
        files = summaries.groupBy("file_name", "_file").agg(F.max("rcv").alias("rcv"))
        done = self.wh.ledger("stream", "files").select("file_name")
        open_files = files.join(done, "file_name", "left_anti")
        if not final:
            latest = summaries.agg(F.max("rcv").alias("m")).first()["m"]
            open_files = open_files.where(F.col("rcv") < F.lit(latest))
        todo = open_files.collect()
        if not todo:
            return
        keys = [r["_file"] for r in todo]
        # A replayed micro-batch rewrites its own staging folder, so staged
        # lines are never duplicated and need no de-duplication shuffle.
        lines = (staged.where(F.col("_file").isin(keys))
                 .select("file_name", "line_no", "received_at", "line").persist())
        parsed = D.parse_lines(lines).persist()
        try:
            self._publish(lines, parsed)
        finally:
            parsed.unpersist()
            lines.unpersist()

    def _publish(self, lines: DataFrame, parsed: DataFrame) -> None:
        """Append the accepted files' rows, fold them into the daily totals and
        commit the decisions (and the new totals version) in one commit."""
        decided = D.file_decisions(parsed, lines).collect()
        accepted = [r["file_name"] for r in decided if r["status"] == "loaded"]
        kinds = {r["kind"] for r in decided if r["status"] == "loaded"}
        for kind, table in D.FILE_KINDS.values():
            if kind in kinds:
                rows = (D.typed_rows(parsed.where(F.col("file_name").isin(accepted)), kind,
                                     keep=("file_name",))
                        .withColumn("_file", file_key_col(F.col("file_name")))
                        .drop("file_name"))
                self.wh.write_deliveries(table, rows)
        tables = dict(D.FILE_KINDS.values())
        entries = [{"layer": "stream", "table_name": "files", "file_name": r["file_name"],
                    "status": r["status"], "rows": int(r["loaded_rows"]),
                    "detail": f"{r['kind']}|{r['data_rows']}"} for r in decided]
        entries += [{"layer": "delivery", "table_name": tables[r["kind"]],
                     "file_name": r["file_name"],
                     "status": "appended" if r["status"] == "loaded" else "rejected",
                     "rows": int(r["loaded_rows"]), "detail": r["received_at"].isoformat(sep=" ")}
                    for r in decided if r["kind"] in tables]
        if self.daily_totals:
            sales = D.typed_rows(parsed.where(F.col("file_name").isin(accepted)), "sales",
                                 keep=("received_at",))
            total = self.merge_daily(daily_contributions(sales, self.allowed_lateness_days))
            loc, n, _ = self.wh.write_run("stream", "daily_sales", total)
            entries.append({"layer": "stream", "table_name": "daily_sales", "location": loc,
                            "rows": n})
        self.wh.commit(entries)

    def merge_daily(self, contrib: DataFrame) -> DataFrame:
        loc = self.wh.location("stream", "daily_sales")
        if loc is None:
            return contrib
        old = self.spark.read.parquet(loc)
        cols = ["on_time_lines", "sales_amount", "quantity", "late_lines"]
        j = old.alias("o").join(contrib.alias("n"), "order_date", "full")
        return j.select("order_date", *[
            (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0)))
            .cast("bigint").alias(c) for c in cols])

    def run(self, lines_path: str, max_files_per_trigger: int | None = None,
            end_of_input: bool = True) -> None:
        """Process the lines available now at ``lines_path`` (a file, a folder or a glob).

        With ``end_of_input`` nothing more will arrive, so every file is decided.
        Otherwise files that may still be arriving wait for a later run.
        """
        reader = self.spark.readStream.schema(LINES_DDL)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(lines_path).writeStream
                 .foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        self.decide(final=end_of_input)

    def decisions(self) -> DataFrame:
        led = self.wh.ledger("stream", "files")
        parts = F.split("detail", r"\|")
        return led.select("file_name", parts[0].alias("kind"), "status",
                          parts[1].cast("bigint").alias("data_rows"),
                          F.col("rows").alias("loaded_rows"))

    def daily(self) -> DataFrame:
        loc = self.wh.location("stream", "daily_sales")
        if loc is None:
            return self.spark.createDataFrame([], DAILY_DDL)
        return self.spark.read.parquet(loc)


def daily_contributions(sales: DataFrame, allowed_lateness_days: int) -> DataFrame:
    """Per order date: on-time line count, sales and quantity, and late line count.

    Lines are cleaned by the corrected sales rules (dates parsed leniently so a
    stream never stops on one bad date); lines without an order date are
    ignored; a line is late when its order date is more than
    ``allowed_lateness_days`` before the date it was received.
    """
    cleaned = sales.select(R.int_date("sls_order_dt", strict=False).alias("order_date"),
                           R.corrected_sales("sls_sales", "sls_quantity", "sls_price")
                           .alias("amount"), F.col("sls_quantity").alias("qty"),
                           F.to_date("received_at").alias("rcv_date"))
    late = F.datediff("rcv_date", "order_date") > allowed_lateness_days
    return (cleaned.where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(
                F.count_if(~late).alias("on_time_lines"),
                F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0)).cast("bigint")
                .alias("sales_amount"),
                F.coalesce(F.sum(F.when(~late, F.col("qty"))), F.lit(0)).cast("bigint")
                .alias("quantity"),
                F.count_if(late).alias("late_lines")))


def stream_extract_ingest(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None,
                          lines_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          end_of_input: bool = True) -> DataFrame:
    """Stream the delivered lines, decide each complete file once, report per file.

    By default the stream reads the ``source_lines`` table of ``source_dir``;
    ``lines_dir`` names a landing folder of delivered-line files instead. Pass
    ``end_of_input=False`` while files may still be arriving.
    """
    proc = DeliveryStream(warehouse or Warehouse.fresh(spark, "stream"))
    # As a glob the table may be one file or a folder of files.
    proc.run(lines_dir or f"{source_dir}/source_lines.parque[t]", max_files_per_trigger, end_of_input)
    return proc.decisions()


def stream_daily_sales(spark: SparkSession, source_dir: str,
                       allowed_lateness_days: int = 30,
                       warehouse: Warehouse | None = None,
                       lines_dir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       end_of_input: bool = True) -> DataFrame:
    """Daily corrected sales of streamed, accepted sales files, late lines counted apart."""
    proc = DeliveryStream(warehouse or Warehouse.fresh(spark, "stream"), daily_totals=True,
                          allowed_lateness_days=allowed_lateness_days)
    # As a glob the table may be one file or a folder of files.
    proc.run(lines_dir or f"{source_dir}/source_lines.parque[t]", max_files_per_trigger, end_of_input)
    return proc.daily()


# Reference SQL (DuckDB): the stream's final result equals the batch outcome.

STREAM_EXTRACT_INGEST_SQL = V.FILE_DECISIONS_SQL

_S, _Q, _P = "CAST(raw[7] AS INTEGER)", "CAST(raw[8] AS INTEGER)", "CAST(raw[9] AS INTEGER)"
_PRICE = (f"CASE WHEN {_P} IS NULL OR {_P} <= 0 THEN CASE WHEN {_Q} IS NULL OR {_Q} = 0 "
          f"THEN NULL ELSE {_S} // {_Q} END ELSE {_P} END")

STREAM_DAILY_SALES_SQL = f"""
WITH p AS ({V.PARSED_LINES_SQL}),
d AS ({V.FILE_DECISIONS_SQL}),
x AS (
  SELECT CASE WHEN length(raw[4]) = 8 THEN CAST(try_strptime(raw[4], '%Y%m%d') AS DATE) END
           AS order_date,
         coalesce({_Q} * ({_PRICE}), {_S}, {_Q} * abs({_P})) AS amount, {_Q} AS qty,
         CAST(p.received_at AS DATE) AS rcv
  FROM p JOIN d ON p.file_name = d.file_name
  WHERE p.kind = 'sales' AND d.status = 'loaded'
)
SELECT order_date,
       count(*) FILTER (WHERE date_diff('day', order_date, rcv) <= 30) AS on_time_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE date_diff('day', order_date, rcv) <= 30), 0)
            AS BIGINT) AS sales_amount,
       CAST(coalesce(sum(qty) FILTER (WHERE date_diff('day', order_date, rcv) <= 30), 0)
            AS BIGINT) AS quantity,
       count(*) FILTER (WHERE date_diff('day', order_date, rcv) > 30) AS late_lines
FROM x WHERE order_date IS NOT NULL GROUP BY 1
"""
