"""Delivered CSV lines: parsing rules, whole-file decisions and exactly-once loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import deliveries as V
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import deliveries as D

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)
CUST_HEAD = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
SALES_HEAD = ("sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
              "sls_sales,sls_quantity,sls_price")


def _lines(spark, files):
    rows = []
    for name, rcv, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, rcv, line + "\r"))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, "
                                       "received_at timestamp_ntz, line string")


def test_parse_rules_and_reasons(spark):
    # Made-up delivery lines covering each rule.
    lines = _lines(spark, [
        ("in/a/cust_info.csv", T0, [
            CUST_HEAD,
            '1,CR1,"Ann, Jr.",Lee,"",,2024-01-31',
            "2,CR2,Bo,Kim,S,M,2023-02-31",
            "3,CR3,Cy,Long" + "x" * 60 + ",S,M,2024-01-01",
            "4,CR4,Di,Ng,S,M",
            "x5,CR5,Ed,Ok,S,M,2024-01-01",
        ]),
        ("in/a/sales_details.csv", T0, [
            SALES_HEAD,
            "SO1,P1,1,20240101,20240105,20240110,10,1,10",
            "SO2,P1,1,20240101,20240105,20240110,12.50,1,10",
        ]),
    ])
    parsed = D.parse_lines(lines)
    reasons = {r["line_no"]: r["reason"] for r in parsed.where(F.col("kind") == "customers")
               .collect()}
    assert reasons == {2: None, 3: "bad_value", 4: "too_long", 5: "field_count",
                       6: "bad_value"}
    first = parsed.where("line_no = 2 AND kind = 'customers'").first()
    assert (first["c_cst_firstname"], first["c_cst_marital_status"], first["c_cst_gndr"]) == \
        ("Ann, Jr.", "", None)
    sales = {r["line_no"]: r["reason"] for r in parsed.where(F.col("kind") == "sales").collect()}
    assert sales == {2: None, 3: "bad_value"}
    decisions = {r["file_name"]: r["status"] for r in D.file_decisions(parsed, lines).collect()}
    assert decisions == {"in/a/cust_info.csv": "rejected", "in/a/sales_details.csv": "rejected"}


def test_incremental_append_is_exactly_once(spark, small_dir):
    wh = Warehouse.fresh(spark)
    first = V.sales_incremental_append(spark, small_dir, warehouse=wh, max_files=1).collect()
    rest = V.sales_incremental_append(spark, small_dir, warehouse=wh).collect()
    again = V.sales_incremental_append(spark, small_dir, warehouse=wh).collect()
    assert len(first) == 1 and sorted(map(tuple, rest)) == sorted(map(tuple, again))
    one_shot = V.sales_incremental_append(spark, small_dir).collect()
    assert sorted(map(tuple, one_shot)) == sorted(map(tuple, again))
    appended = sum(r["rows_appended"] for r in again)
    base = spark.read.parquet(f"{small_dir}/crm_sales_details.parquet").count()
    assert wh.read("bronze", "crm_sales_details").count() == base + appended
    assert max(r["total_rows_after"] for r in again) == base + appended


def test_rewritten_file_is_not_duplicated(spark, small_dir):
    wh = Warehouse.fresh(spark)
    lines = spark.read.parquet(f"{small_dir}/source_lines.parquet")
    parsed, decisions = V.decide_files(lines)
    accepted = [r["file_name"] for r in decisions.where("status = 'loaded' AND kind = 'sales'")
                .collect()]
    rows = (D.typed_rows(parsed.where(F.col("file_name").isin(accepted)), "sales",
                         keep=("file_name",))
            .withColumn("_file", F.regexp_replace("file_name", r"[^A-Za-z0-9_.-]", "_"))
            .drop("file_name"))
    # A stop after the data write but before the ledger commit: the file is written again.
    wh.write_deliveries("crm_sales_details", rows)
    wh.adopt("bronze", {"crm_sales_details": f"{small_dir}/crm_sales_details.parquet"})
    V.append_accepted(wh, parsed, decisions, "sales")
    base = spark.read.parquet(f"{small_dir}/crm_sales_details.parquet").count()
    assert wh.read("bronze", "crm_sales_details").count() == base + rows.count()


def test_customer_upsert_resumes_to_same_table(spark, small_dir):
    wh = Warehouse.fresh(spark)
    V.customer_upsert(spark, small_dir, warehouse=wh, max_files=1)
    resumed = V.customer_upsert(spark, small_dir, warehouse=wh)
    again = V.customer_upsert(spark, small_dir, warehouse=wh)
    one_shot = V.customer_upsert(spark, small_dir)
    key = ["cst_id", "cst_create_date"]
    a = sorted(map(tuple, resumed.select(*key).collect()), key=str)
    assert a == sorted(map(tuple, again.select(*key).collect()), key=str)
    assert a == sorted(map(tuple, one_shot.select(*key).collect()), key=str)
    assert resumed.select("cst_id").distinct().count() == resumed.count()


def test_upsert_equals_cleaning_all_rows_together(spark, small_dir):
    from salesmart.plans import silver as S
    from salesmart.sources import read_source
    lines = spark.read.parquet(f"{small_dir}/source_lines.parquet")
    parsed, decisions = V.decide_files(lines)
    ok = [r["file_name"] for r in decisions.where("status='loaded' AND kind='customers'")
          .collect()]
    delivered = D.typed_rows(parsed.where(F.col("file_name").isin(ok)), "customers")
    everything = read_source(spark, small_dir, "crm_cust_info").unionByName(delivered)
    expected = S.clean_customers(everything).select("cst_id", "cst_create_date").collect()
    got = V.customer_upsert(spark, small_dir).select("cst_id", "cst_create_date").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_quarantine_and_load_check_agree(spark, small_dir):
    q = V.delivery_quarantine(spark, small_dir)
    check = {r["file_name"]: r for r in V.extract_load_check(spark, small_dir).collect()}
    rejected = {r["file_name"] for r in q.select("file_name").distinct().collect()}
    assert rejected == {f for f, r in check.items() if not r["counts_match"]}
    assert all(r["header_matches"] for r in check.values())
