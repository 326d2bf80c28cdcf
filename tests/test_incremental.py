"""Customer history and the sales fact over deliveries, by small worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of

from salesmart.plans import incremental
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import BRONZE_DDL
from salesmart.sources.tables import source_path

CUSTOMER_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _customer(cst_id, first="Ann", status="S", created=dt.date(2024, 1, 1)):
    return (cst_id, f"CR{cst_id}", first, "Lee", status, "F", created)


def _versions(spark, first, delivered):
    ddl = BRONZE_DDL["crm_cust_info"]
    rows = incremental.customer_versions(
        spark.createDataFrame(first, ddl),
        spark.createDataFrame([(*row, at) for row, at in delivered], ddl + ", received_at TIMESTAMP_NTZ")).collect()
    return sorted((r["customer_id"], r["version"], r["first_name"], r["marital_status"], r["valid_from"],
                   r["valid_to"], r["is_current"]) for r in rows)


def test_history_opens_a_version_only_where_a_tracked_value_changes(spark):
    first, second, third = (dt.datetime(2025, 3, day, 8) for day in (1, 5, 9))
    got = _versions(spark, [_customer(1), _customer(None)], [
        (_customer(1, " Ann ", "s "), first),                      # spaces and code case only
        (_customer(1, status="M"), second), (_customer(2), second),
        (_customer(1, status="M"), second),                        # sent twice
        (_customer(1), third), (_customer(None), third)])          # back to the earlier value
    assert got == [
        (1, 1, "Ann", "Single", None, dt.date(2025, 3, 4), False),
        (1, 2, "Ann", "Married", dt.date(2025, 3, 5), dt.date(2025, 3, 8), False),
        (1, 3, "Ann", "Single", dt.date(2025, 3, 9), None, True),
        (2, 1, "Ann", "Single", dt.date(2025, 3, 5), None, True)]


def test_history_takes_the_latest_record_of_a_day(spark):
    morning, evening = dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 3, 1, 20)
    got = _versions(spark, [], [(_customer(1, "New", created=dt.date(2025, 2, 2)), morning),
                                (_customer(1, "Old", created=dt.date(2025, 1, 1)), evening)])
    assert got == [(1, 1, "New", "Single", dt.date(2025, 3, 1), None, True)]


def test_history_is_the_same_when_deliveries_are_applied_again(spark, small_dir):
    wh = Warehouse.fresh(spark)
    once = rows_of(incremental.customer_dimension_history(spark, small_dir, warehouse=wh))
    assert rows_of(incremental.customer_dimension_history(spark, small_dir, warehouse=wh)) == once


@pytest.fixture()
def shop(spark, tmp_path):
    """A made-up shop: customer 7 is known, 5 and 9 arrive after their first sales."""
    day = dt.datetime(2024, 1, 1)
    tables = {
        "crm_cust_info": [_customer(7), _customer(7), _customer(None)],
        "crm_prd_info": [(1, "AA-BB-X1", "Tent", 5, "M", day, None)],
        "crm_sales_details": [("SO1", "X1", 5, 20240105, 20240106, 20240107, 10, 2, 5),
                              ("SO1", "X1", 7, 20240105, 20240106, 20240107, None, 2, 5)],
        "erp_px_cat_g1v2": [("AA_BB", "Camping", "Tents", "No")]}
    for table, rows in tables.items():
        spark.createDataFrame(rows, BRONZE_DDL[table]).write.parquet(source_path(str(tmp_path), table))
    files = [
        ("a/sales_details.csv", 1, [SALES_HEADER, "SO2,X1,9,20250101,20250102,20250103,5,1,5", "SO3,none,,0,0,0,5,1,5"]),
        ("b/cust_info.csv", 2, [CUSTOMER_HEADER, "9,CR9,Bo,Ek,S,M,2025-01-01", "5,CR5,Cy,Oh,S,M,2025-01-01"]),
        ("c/cust_info.csv", 3, [CUSTOMER_HEADER, "3,CR3,Di,Ax,S,M,not a date"]),
        ("d/cust_info.csv", 4, [CUSTOMER_HEADER, "4,CR4,Ed,Ur,S,M,2025-01-01", "9,CR9,Bo,Ek,M,M,2025-01-02"])]
    lines = [(name, number, dt.datetime(2025, 1, received), line + "\r")
             for name, received, text in files for number, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, line STRING") \
        .write.parquet(source_path(str(tmp_path), "delivery_lines"))
    return str(tmp_path)


def test_sales_get_the_key_of_a_customer_who_arrives_later(spark, shop):
    wh = Warehouse.fresh(spark)

    def keys(**options):
        fact = incremental.incremental_fact_refresh(spark, shop, warehouse=wh, **options)
        return sorted((r["order_number"], r["product_key"], r["customer_key"], r["sales_amount"])
                      for r in fact.fillna(-1).collect())

    before = [("SO1", 1, -1, 10), ("SO1", 1, 1, 10), ("SO2", 1, -1, 5), ("SO3", -1, -1, 5)]
    after = [("SO1", 1, 1, 10), ("SO1", 1, 2, 10), ("SO2", 1, 3, 5), ("SO3", -1, -1, 5)]
    assert keys(max_files=1) == before
    assert keys(max_files=1) == after
    assert keys() == after
    assert keys() == after
    # A rejected file gives no key; the next new customer continues the numbering.
    assert {r["customer_id"]: r["customer_key"] for r in wh.read("fact", "customer_keys").collect()} == {
        7: 1, 5: 2, 9: 3, 4: 4}


def test_fact_does_not_depend_on_where_runs_stop(spark, small_dir):
    at_once = rows_of(incremental.incremental_fact_refresh(spark, small_dir))
    wh = Warehouse.fresh(spark)
    for _ in range(3):
        in_steps = incremental.incremental_fact_refresh(spark, small_dir, warehouse=wh, max_files=11)
    assert rows_of(in_steps) == at_once
