"""Erasing customers, going back to earlier refreshes and whose tables SQL names show."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from salesmart.plans import loads, retention
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import BRONZE_DDL, SOURCE_TABLES


@pytest.fixture()
def made_up(spark, small_dir, tmp_path):
    """A folder of source tables in which four tables hold made-up rows."""
    rows = {
        "crm_cust_info": [(1, "CR-01", "Ann", "A", "S", "F", None), (1, "CR-01b", "Ann", "A", "S", "F", None),
                          (None, "CR-01", "Ann", "A", None, None, None), (2, "CR-02", "Bo", "B", "M", "M", None)],
        "crm_sales_details": [("SO1", "P1", 1, 20240101, 20240102, 20240103, 10, 1, 10),
                              ("SO2", "P1", 2, 20240101, 20240102, 20240103, 10, 1, 10),
                              ("SO3", "P1", None, 20240101, 20240102, 20240103, 10, 1, 10)],
        "erp_cust_az12": [("NAScr01", None, "F"), ("nas CR-01B", None, "F"), ("NASNASCR01", None, "F"), ("CR02", None, "M")],
        "erp_loc_a101": [("C-R 01", "DE"), ("CR-02", "FR")],
    }
    for table in SOURCE_TABLES:
        frame = (spark.createDataFrame(rows[table], BRONZE_DDL[table]) if table in rows
                 else spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")))
        frame.write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


def test_erasure_removes_and_clears_what_belongs_to_the_customer(spark, made_up):
    wh = Warehouse.fresh(spark, catalog_prefix="t_erase_")
    loads.warehouse_refresh(spark, made_up, warehouse=wh)
    report = retention.customer_erasure(spark, made_up, [1], warehouse=wh).collect()
    assert {tuple(r) for r in report} == {
        ("bronze", "crm_cust_info", 3, 0, 1), ("bronze", "crm_sales_details", 0, 1, 3),
        ("bronze", "erp_cust_az12", 2, 0, 2), ("bronze", "erp_loc_a101", 1, 0, 1),
        ("silver", "crm_cust_info", 1, 0, 1), ("silver", "crm_sales_details", 0, 1, 3),
        ("silver", "erp_cust_az12", 2, 0, 2), ("silver", "erp_loc_a101", 1, 0, 1)}
    assert [r.customer_id for r in spark.table("t_erase_gold.dim_customers").collect()] == [2]
    assert spark.table("t_erase_gold.fact_sales").count() == 3
    assert retention.refreshes(wh) == {}


def test_erasure_leaves_folders_of_other_processes(spark, made_up):
    first = Warehouse.fresh(spark, catalog_prefix=None)
    loads.load_bronze(first, loads.default_manifest(made_up))
    loads.load_silver(first)
    later = Warehouse(spark, first.root, catalog_prefix=None)
    retention.erase_customers(later, [1])
    listed = {e["detail"] for e in later.entries() if e["layer"] == "_obsolete"}
    assert first.location("bronze", "crm_cust_info") in listed
    assert spark.read.parquet(first.location("bronze", "crm_cust_info")).count() == 4


def counts(spark, prefix):
    return {(layer, t.name): spark.table(f"{prefix}{layer}.{t.name}").count()
            for layer in loads.LAYERS for t in spark.catalog.listTables(f"{prefix}{layer}") if not t.isTemporary}


def test_going_back_shows_exactly_the_earlier_refresh(spark, made_up, small_dir):
    wh = Warehouse.fresh(spark, catalog_prefix="t_back_")
    for number, source in enumerate([small_dir, made_up, small_dir], 1):
        loads.warehouse_refresh(spark, source, warehouse=wh, refresh_id=f"r{number}")
        if number == 2:
            wanted = counts(spark, "t_back_")
    assert len(wanted) == 15 and counts(spark, "t_back_") != wanted
    assert retention.restore_refresh(wh) == "r2" and counts(spark, "t_back_") == wanted
    commits = len(wh.entries())
    assert retention.restore_refresh(wh, "r2") == "r2" and len(wh.entries()) == commits
    oldest = {e["location"] for e in retention.refreshes(wh)["r1"]}
    assert retention.forget_refresh(wh, "r1") == []
    assert not any(os.path.exists(path.removeprefix("file:")) for path in oldest)
    assert list(retention.refreshes(wh)) == ["r2", "r3"] and counts(spark, "t_back_") == wanted
    with pytest.raises(LookupError):
        retention.restore_refresh(wh)
    with pytest.raises(ValueError):
        retention.forget_refresh(wh, "r2")


def test_measuring_and_checking_leave_the_names_alone(spark, small_dir, made_up):
    wh = Warehouse.fresh(spark)
    loads.warehouse_refresh(spark, small_dir, warehouse=wh)
    before = counts(spark, "")
    loads.load_metrics(spark, made_up)
    loads.bronze_load_check(spark, made_up)
    assert counts(spark, "") == before and len(before) == 15


def test_names_never_show_two_warehouses(spark, small_dir, made_up):
    first = Warehouse.fresh(spark, catalog_prefix="t_one_")
    loads.warehouse_refresh(spark, small_dir, warehouse=first)
    second = Warehouse.fresh(spark, catalog_prefix="t_one_")
    loads.load_bronze(second, loads.default_manifest(made_up))
    loads.load_silver(second)
    assert {layer for layer, _ in counts(spark, "t_one_")} == {"bronze", "silver"}
    loads.publish_gold(second)
    assert spark.table("t_one_gold.fact_sales").count() == 3
    loads.load_silver(first)
    shown = counts(spark, "t_one_")
    assert len(shown) == 15 and shown["silver", "crm_sales_details"] == first.read("silver", "crm_sales_details").count()


def test_access_report_counts_every_value_of_a_customer(spark, made_up):
    rows = {(r.customer_id, r.table_name, r.column_name, r.value): r.row_count
            for r in retention.customer_access_report(spark, made_up, [1, 2, 3]).collect()}
    assert rows[1, "crm_cust_info", "cst_key", "CR-01"] == 2 and rows[1, "crm_cust_info", "cst_id", "1"] == 2
    assert rows[1, "erp_cust_az12", "gen", "F"] == 2 and rows[2, "erp_loc_a101", "cntry", "FR"] == 1
    assert rows[2, "crm_sales_details", "sls_ord_num", "SO2"] == 1
    assert {key[0] for key in rows} == {1, 2} and not any(key[3] is None for key in rows)
