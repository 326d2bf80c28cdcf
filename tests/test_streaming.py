"""Streaming ingest gives the batch outcome whatever the micro-batch cuts and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart.plans import deliveries as V
from salesmart.plans.warehouse import Warehouse, file_key, file_key_col
from salesmart.streaming import deliveries as SD


def _landing(spark, small_dir, tmp_path):
    """Split the delivered lines into one file per arrival time (a landing folder)."""
    lines = spark.read.parquet(os.path.join(small_dir, "source_lines.parquet"))
    folder = str(tmp_path / "landing")
    for i, r in enumerate(lines.select("received_at").distinct().orderBy("received_at")
                          .collect()):
        (lines.where(F.col("received_at") == r["received_at"]).coalesce(1)
         .write.parquet(f"{folder}/part{i:04d}"))
    return folder


def test_stream_matches_batch_ingest(spark, small_dir, tmp_path):
    folder = _landing(spark, small_dir, tmp_path)
    got = SD.stream_extract_ingest(spark, small_dir, lines_dir=folder + "/*",
                                   max_files_per_trigger=1)
    batch = V.extract_csv_ingest(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_restart_decides_each_file_once(spark, small_dir, tmp_path):
    folder = _landing(spark, small_dir, tmp_path)
    wh = Warehouse.fresh(spark, "stream")
    SD.stream_extract_ingest(spark, small_dir, warehouse=wh, lines_dir=folder + "/*",
                             max_files_per_trigger=2)
    again = SD.stream_extract_ingest(spark, small_dir, warehouse=wh, lines_dir=folder + "/*")
    entries = wh.commits().where("layer = 'stream' AND table_name = 'files'")
    assert entries.count() == entries.select("file_name").distinct().count()
    assert again.count() == entries.count()


def test_daily_totals_do_not_depend_on_batches(spark, small_dir, tmp_path):
    folder = _landing(spark, small_dir, tmp_path)
    one = SD.stream_daily_sales(spark, small_dir)
    many = SD.stream_daily_sales(spark, small_dir, lines_dir=folder + "/*",
                                 max_files_per_trigger=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert one.where("late_lines > 0").count() > 0


def test_table_stored_as_a_folder(spark, small_dir, tmp_path):
    (spark.read.parquet(os.path.join(small_dir, "source_lines.parquet")).repartition(3)
     .write.parquet(str(tmp_path / "source_lines.parquet")))
    got = SD.stream_extract_ingest(spark, str(tmp_path))
    batch = V.extract_csv_ingest(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_file_split_over_two_runs_loads_whole(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "source_lines.parquet"))
    folder, wh = str(tmp_path / "landing"), Warehouse.fresh(spark, "stream")
    for part, last in (("line_no <= 3", False), ("line_no > 3", True)):
        lines.where(part).write.mode("append").parquet(folder)
        if not last:
            latest = lines.agg(F.max("received_at")).first()[0]
            decided = SD.stream_extract_ingest(spark, small_dir, warehouse=wh, lines_dir=folder,
                                               end_of_input=False)
            newest = {r[0] for r in lines.where(F.col("received_at") == latest)
                      .select("file_name").distinct().collect()}
            assert not newest & {r["file_name"] for r in decided.collect()}
    final = {r["file_name"]: tuple(r) for r in SD.stream_extract_ingest(
        spark, small_dir, warehouse=wh, lines_dir=folder).collect()}
    batch = {r["file_name"]: tuple(r) for r in V.extract_csv_ingest(spark, small_dir).collect()}
    assert newest and all(final[name] == batch[name] for name in newest)


def test_file_names_have_storage_keys_of_their_own(spark):
    names = ["in/a/sales.csv", "in_a/sales.csv", "in/a_sales.csv", "é.csv"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
            .select(file_key_col(F.col("n"))).collect()]
    assert keys == [file_key(n) for n in names] and len(set(keys)) == len(names)
