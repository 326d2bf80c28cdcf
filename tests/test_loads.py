"""Load jobs: full refresh, skipped and failed extracts, all-or-nothing silver, publish."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import loads
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import BRONZE_DDL, SOURCE_TABLES


def _manifest(d):
    return loads.default_manifest(d)


def test_bronze_load_is_repeatable_and_keeps_rows(spark, small_dir):
    wh = Warehouse.fresh(spark)
    first = loads.load_bronze(wh, _manifest(small_dir))
    assert [r["status"] for r in first] == ["loaded"] * 6
    counts = {t: wh.read("bronze", t).count() for t in SOURCE_TABLES}
    loads.load_bronze(wh, _manifest(small_dir))
    assert {t: wh.read("bronze", t).count() for t in SOURCE_TABLES} == counts
    src = spark.read.parquet(os.path.join(small_dir, "crm_cust_info.parquet"))
    got = wh.read("bronze", "crm_cust_info")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def test_missing_extract_is_skipped_and_bad_one_stops(spark, small_dir, tmp_path):
    wh = Warehouse.fresh(spark)
    loads.load_bronze(wh, _manifest(small_dir))
    before = wh.read("bronze", "crm_prd_info").count()
    # A made-up extract whose cost column is text, so it does not fit INT.
    bad = str(tmp_path / "bad_prd.csv")
    with open(bad, "w") as fh:
        fh.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
                 "1,AA-BB-X,name,cheap,M,2020-01-01,\n")
    manifest = [("crm_cust_info", str(tmp_path / "absent.csv")),
                ("crm_prd_info", bad)] + _manifest(small_dir)[2:]
    report = loads.load_bronze(wh, manifest)
    assert [r["status"] for r in report] == ["skipped", "failed"] + ["not_run"] * 4
    assert wh.read("bronze", "crm_prd_info").count() == before
    assert wh.read("bronze", "crm_cust_info").count() > 0


def test_csv_extract_keeps_empty_string_apart_from_null(spark, tmp_path):
    from salesmart.sources.csv_files import csv_ingest
    path = str(tmp_path / "loc.csv")
    with open(path, "w") as fh:
        fh.write('cid,cntry\nCU-1,""\nCU-2,\n"CU-3","A, B"\n')
    rows = {r["cid"]: r["cntry"] for r in csv_ingest(spark, path, "erp_loc_a101").collect()}
    assert rows == {"CU-1": "", "CU-2": None, "CU-3": "A, B"}


def test_failed_silver_load_keeps_previous_silver(spark, small_dir, tmp_path):
    wh = Warehouse.fresh(spark)
    loads.load_bronze(wh, _manifest(small_dir))
    loads.load_silver(wh)
    before = {t: wh.location("silver", t) for t in SOURCE_TABLES}
    # Corrupt bronze sales with an impossible calendar date, which fails the silver run.
    bad = wh.read("bronze", "crm_sales_details").limit(1).withColumn(
        "sls_order_dt", F.lit(20230231))
    loc, rows, _ = wh.write_run("bronze", "crm_sales_details", bad)
    wh.commit([{"layer": "bronze", "table_name": "crm_sales_details", "location": loc,
                "rows": rows}])
    with pytest.raises(Exception):
        loads.load_silver(wh)
    assert {t: wh.location("silver", t) for t in SOURCE_TABLES} == before


def test_silver_load_report(spark, small_dir):
    report = {r["table_name"]: r["rows_written"]
              for r in loads.silver_load(spark, small_dir).collect()}
    src = spark.read.parquet(os.path.join(small_dir, "crm_cust_info.parquet"))
    assert report["crm_cust_info"] == src.where("cst_id IS NOT NULL").select("cst_id") \
        .distinct().count()
    sales = spark.read.parquet(os.path.join(small_dir, "crm_sales_details.parquet")).count()
    assert report["crm_sales_details"] == sales


def test_gold_publish_replaces_objects(spark, small_dir):
    wh = Warehouse.fresh(spark, catalog_prefix="t_pub_")
    loads.load_bronze(wh, _manifest(small_dir))
    loads.load_silver(wh)
    first = loads.publish_gold(wh)
    second = loads.publish_gold(wh)
    assert [(r["object_name"], r["row_count"], r["column_count"]) for r in first] == \
        [(r["object_name"], r["row_count"], r["column_count"]) for r in second]
    assert [r["column_count"] for r in first] == [10, 11, 9]
    n = spark.sql("SELECT count(*) FROM t_pub_gold.fact_sales").first()[0]
    assert n == first[2]["row_count"]


def test_refresh_resumes_after_a_stop(spark, small_dir):
    wh = Warehouse.fresh(spark, catalog_prefix="t_ref_")
    loads.warehouse_refresh(spark, small_dir, warehouse=wh, refresh_id="r1",
                            stop_after="silver")
    written = {e["table_name"]: e["location"] for e in wh.entries() if e["layer"] == "_refresh_silver"}
    # Readers see no layer of an unfinished refresh.
    assert not any(wh.current_locations(layer) for layer in loads.LAYERS)
    final = loads.warehouse_refresh(spark, small_dir, warehouse=wh, refresh_id="r1")
    assert {t: wh.location("silver", t) for t in SOURCE_TABLES} == written
    published = [e for e in wh.entries() if e["layer"] in loads.LAYERS]
    assert len(published) == 14 and len({e["commit_id"] for e in published}) == 1
    assert all(e["rows"] > 0 and e["elapsed_ms"] is not None for e in published)
    once = loads.warehouse_refresh(spark, small_dir,
                                   warehouse=Warehouse.fresh(spark, catalog_prefix="t_ref2_"))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, once.collect()))


def test_load_check_reports_complete_tables(spark, small_dir):
    rows = loads.bronze_load_check(spark, small_dir).collect()
    assert len(rows) == 6 and all(r["complete"] for r in rows)
    assert all(r["source_rows"] == r["bronze_rows"] for r in rows)


def test_load_check_flags_unpublished_table(spark, small_dir, tmp_path):
    wh = Warehouse.fresh(spark)
    manifest = _manifest(small_dir)
    loads.load_bronze(wh, [(t, p) for t, p in manifest if t != "erp_loc_a101"])
    rows = {r["table_name"]: r for r in loads.check_load_complete(wh, manifest).collect()}
    assert rows["erp_loc_a101"]["complete"] is False
    assert rows["erp_loc_a101"]["bronze_rows"] is None
    assert rows["crm_cust_info"]["complete"] is True


def test_refresh_without_an_id_picks_up_a_changed_source(spark, small_dir, tmp_path):
    source = tmp_path / "source"
    for t in SOURCE_TABLES:
        rows = spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
        (rows.limit(100) if t == "crm_sales_details" else rows).write.parquet(str(source / f"{t}.parquet"))
    wh = Warehouse.fresh(spark, catalog_prefix="t_again_")
    loads.warehouse_refresh(spark, small_dir, warehouse=wh)
    again = {(r["layer"], r["table_name"]): r["row_count"]
             for r in loads.warehouse_refresh(spark, str(source), warehouse=wh).collect()}
    assert again["bronze", "crm_sales_details"] == again["silver", "crm_sales_details"] == 100


def test_gold_follows_a_silver_reload(spark, small_dir):
    wh = Warehouse.fresh(spark, catalog_prefix="t_follow_")
    loads.load_bronze(wh, _manifest(small_dir))
    loads.load_silver(wh)
    loads.publish_gold(wh)
    fewer = wh.read("bronze", "crm_cust_info").where("cst_id % 2 = 0")
    location, rows, _ = wh.write_run("bronze", "crm_cust_info", fewer)
    wh.commit([{"layer": "bronze", "table_name": "crm_cust_info", "location": location, "rows": rows}])
    loads.load_silver(wh)
    assert spark.table("t_follow_gold.dim_customers").where("customer_id % 2 = 1").count() == 0


def test_renamed_column_fails_its_entry_and_keeps_the_reason(spark, small_dir, tmp_path):
    path = str(tmp_path / "renamed.parquet")
    spark.read.parquet(os.path.join(small_dir, "erp_loc_a101.parquet")).withColumnRenamed(
        "cntry", "country").write.parquet(path)
    wh = Warehouse.fresh(spark)
    (entry,) = loads.load_bronze(wh, [("erp_loc_a101", path)])
    assert entry["status"] == "failed"
    assert "country" in wh.commits().where("layer = '_problem'").first()["detail"]
    assert not loads.check_load_complete(wh, [("erp_loc_a101", path)]).first()["complete"]


def test_layers_answer_sql_right_after_their_own_load(spark, small_dir):
    wh = Warehouse.fresh(spark, catalog_prefix="t_names_")
    loads.load_bronze(wh, _manifest(small_dir))
    assert spark.table("t_names_bronze.crm_cust_info").count() == wh.read("bronze", "crm_cust_info").count()
    loads.load_silver(wh)
    assert spark.table("t_names_silver.crm_cust_info").count() == wh.read("silver", "crm_cust_info").count()
    fewer = wh.read("bronze", "crm_cust_info").where("cst_id = 20001")
    loads.publish(wh, [dict(zip(("layer", "table_name", "location", "rows"),
                                ("bronze", "crm_cust_info", *wh.write_run("bronze", "crm_cust_info", fewer)[:2])))])
    loads.load_silver(wh)
    assert spark.table("t_names_bronze.crm_cust_info").count() == fewer.count()
    assert spark.table("t_names_silver.crm_cust_info").count() == 1


def test_csv_load_keeps_texts_exactly_and_counts_them(spark, tmp_path):
    # Made-up locations with spaces, quotes and line breaks.
    (tmp_path / "loc.csv").write_bytes(
        b'any,header\n" CU-1\t","a ""b"", c"\n"CU\r\n2",""\nCU-3,\nCU-3,\n')
    (tmp_path / "cat.csv").write_text("id,cat,subcat,maintenance\nAA,Camping,Tents\n")
    wh = Warehouse.fresh(spark, catalog_prefix="t_csv_")
    report = loads.load_with_totals(wh, [("erp_loc_a101", str(tmp_path / "loc.csv")),
                                         ("erp_px_cat_g1v2", str(tmp_path / "cat.csv"))]).collect()
    assert [tuple(r)[:5] for r in report] == [
        ("erp_loc_a101", "loaded", 4, 2, 1), ("erp_px_cat_g1v2", "failed", 0, 0, 0), ("TOTAL", "failed", 4, 2, 1)]
    assert sorted(map(tuple, wh.read("bronze", "erp_loc_a101").collect()), key=str) == sorted(
        [(" CU-1\t", 'a "b", c'), ("CU\r\n2", ""), ("CU-3", None), ("CU-3", None)], key=str)


def test_an_extract_in_several_parts_loads_whole(spark, tmp_path):
    rows = [("CO_DE", "Bikes", "Road", "Yes"), ("CO_PD", "Bikes", None, "No")]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], BRONZE_DDL["erp_px_cat_g1v2"]).write.parquet(f"{tmp_path}/{i}.parquet")
    wh = Warehouse.fresh(spark, catalog_prefix=None)
    report = loads.load_bronze(wh, [("erp_px_cat_g1v2", [f"{tmp_path}/0.parquet", f"{tmp_path}/1.parquet"])])
    assert [(r["status"], r["rows"]) for r in report] == [("loaded", 2)]
    assert sorted(map(tuple, wh.read("bronze", "erp_px_cat_g1v2").collect())) == rows
