"""Findings that follow deliveries, compared with counting everything again after each file."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from salesmart.plans import changes, identifiers, monitoring, reach
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import BRONZE_DDL

CUSTOMERS = [(1, "CR1", "A", "B", "S", "M", None), (None, "CR2", "A", "B", "S", "M", None)]
SALES = [("SO1", "P1", 1, 20240101, 20240102, 20240103, 10, 1, 10), ("SO2", "P1", 7, 0, 20240102, 20240103, 10, 1, 10)]
# Made-up deliveries; the third file is rejected for its impossible number.
FILES = {
    "in/1/sales_details.csv": ["SO1,P1,1,20240101,20240102,20240103,10,1,10", "SO3,P1,9,20240105,20240102,20240103,11,1,10"],
    "in/2/cust_info.csv": ["7,CR7,A,B,S,M,2024-01-01", "1,CR1,A,B,S,M,2024-01-01"],
    "in/3/sales_details.csv": ["SO4,P1,two,20240101,20240102,20240103,10,1,10"],
    "in/4/sales_details.csv": ["SO1,P1,1,20240101,20240102,20240103,10,1,10", "SO3,P1,,20240105,20240102,20240103,11,1,10",
                               "SO2,P1,7,0,20240102,20240103,10,1,10"],
    "in/5/cust_info.csv": ["9,CR9,A,B,S,M,2024-01-01"],
}


def plain_findings(customers, sales):
    ids = Counter(c[0] for c in customers)
    bad_dates = {(i, s[i]) for s in sales for i in (3, 4, 5) if s[i] is not None and len(str(s[i])) != 8}
    return {
        "duplicate_key_report": sum(n > 1 or key is None for key, n in ids.items()),
        "orphan_fact_rows": len({s[2] for s in sales} - (set(ids) - {None})),
        "repeated_sales_lines": sum(n > 1 for n in Counter(sales).values()),
        "sales_consistency_report": len({s[6:] for s in sales if s[6] != s[7] * s[8]}),
        "invalid_int_dates": len(bad_dates), "date_order_violations": sum(s[3] > min(s[4:6]) for s in sales)}


@pytest.mark.parametrize("step", [None, 2])
def test_findings_equal_a_full_recount(spark, step):
    rows = [(name, n, f"2024-02-0{name[3]} 00:00:00", line + "\r") for name, lines in FILES.items()
            for n, line in enumerate(["header", *lines], 1)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, received_at STRING, line STRING").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    first = {"crm_cust_info": spark.createDataFrame(CUSTOMERS, BRONZE_DDL["crm_cust_info"]),
             "crm_sales_details": spark.createDataFrame(SALES, BRONZE_DDL["crm_sales_details"])}
    wh = Warehouse.fresh(spark, catalog_prefix=None)
    for _ in range(1 if step is None else 4):
        monitoring.take_in(wh, lines, first, max_files=step)
    got = monitoring._stored(wh, "history").where("file_name is not null").collect()
    customers, sales, wanted = list(CUSTOMERS), list(SALES), {}
    before = plain_findings(customers, sales)
    for name, added in FILES.items():
        if "in/3" not in name:
            fields = [line.split(",") for line in added]
            if "cust" in name:
                customers += [(int(f[0]), *f[1:]) for f in fields]
            else:
                sales += [(*f[:2], *(int(v) if v else None for v in f[2:])) for f in fields]
        now = plain_findings(customers, sales)
        wanted |= {(name, check): (now[check], now[check] - before[check]) for check in now}
        before = now
    assert {(r.file_name, r.check_name): (r.findings, r.change) for r in got} == wanted and len(got) == len(wanted)
    open_now = monitoring.current_findings(wh).groupBy("check_name").agg(F.sum("findings")).collect()
    assert dict(open_now) == {check: n for check, n in before.items() if n}


@pytest.mark.parametrize("customers, sales", [(CUSTOMERS, SALES), (CUSTOMERS * 2, SALES * 3), ([], [])])
def test_first_findings_are_summed_without_reading_the_lines_counts_again(spark, customers, sales):
    plans = {}

    class Noting(Warehouse):
        def write_run(self, layer, table, df):
            plans[table] = df._jdf.queryExecution().executedPlan().toString()
            return super().write_run(layer, table, df)

    wh = Noting.fresh(spark, catalog_prefix=None)
    monitoring._count_first_rows(wh, {"crm_cust_info": spark.createDataFrame(customers, BRONZE_DDL["crm_cust_info"]),
                                      "crm_sales_details": spark.createDataFrame(sales, BRONZE_DDL["crm_sales_details"])},
                                 monitoring.DEFAULT_AS_OF)
    assert "Not(EqualTo(check_name,repeated_sales_lines))" in plans["history"]
    found = {r.check_name: r.findings for r in monitoring._stored(wh, "history").where("findings = change").collect()}
    assert found == plain_findings(customers, sales)


def test_comparison_pairs_equal_rows_and_counts_the_rest(spark):
    names = "sls_ord_num STRING, sls_prd_key STRING, a INT, b INT"
    old = [("SO1000", "P", 1, None), ("SO1001", "P", 1, 1), ("SO1001", "P", 1, 1), ("SO2000", "P", 1, 1), ("SO3", "P", 1, 1)]
    new = [("SO1000", "P", None, 1), ("SO1001", "P", 1, 1), ("SO2000", "P", 1, 1), ("SO4", "P", 1, 1), ("SO4", "P", 1, 1)]
    got = changes.compare_sales(spark.createDataFrame(old, names), spark.createDataFrame(new[::-1], names)).collect()
    assert {tuple(r) for r in got} == {("SO1000", "P", "changed", 1, 1), ("SO1001", "P", "changed", 1, 0),
                                       ("SO3", "P", "removed", 1, 0), ("SO4", "P", "added", 0, 2)}


def test_ids_one_edit_apart_match_a_comparison_of_all_pairs(spark):
    left = ["ABC", "AC", "XABC", "ACB", "ABD", "", "A", "AAAA", "ABCD"]
    right = ["ABC", "B", "AAA", "ABCDE", ""]

    def distance(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))
    got = identifiers.one_edit_apart(spark.createDataFrame([(x,) for x in left], "l STRING"),
                                     spark.createDataFrame([(x,) for x in right], "r STRING")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in left for b in right if distance(a, b) == 1)


def test_shortened_ids_are_never_broadcast(spark):
    ids = spark.createDataFrame([("ABC",)], "l STRING")
    plan = identifiers.one_edit_apart(ids, ids.toDF("r"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_keys_of_a_wide_table_take_few_passes(spark, monkeypatch):
    passes, look = [], identifiers._agreements
    monkeypatch.setattr(identifiers, "_agreements", lambda *args: passes.append(args) or look(*args))
    monkeypatch.setattr(identifiers, "_FIRST_ROWS", 500)
    frame = spark.range(1000).selectExpr("id % 2 AS a", "id div 2 % 2 AS b", "id div 4 % 2 AS c", "id div 8 % 5 AS d",
                                         "id div 40 AS e", "0 AS f")
    assert identifiers.minimal_keys(frame) == [("a", "b", "c", "d", "e")]
    assert sum(len(sets) for _, _, sets in passes) < 20


def test_minimal_keys_treat_nulls_as_equal(spark):
    rows = [(1, None, "x", 1), (1, "a", "y", 1), (2, None, "y", 1), (2, "a", "x", 1), (2, "a", "x", 1)]
    frame = spark.createDataFrame(rows, "a INT, b STRING, c STRING, d INT")
    assert identifiers.minimal_keys(frame) == [("a", "b"), ("a", "c"), ("b", "c")]
    assert identifiers.minimal_keys(frame.limit(1)) == [("a",), ("b",), ("c",), ("d",)]


def test_reach_counts_a_customer_once_in_merged_cells(spark):
    star = spark.range(30000).selectExpr(
        "id % 10000 AS customer_id", "make_date(2023 + cast(id % 2 AS INT), 1, 1) AS order_date",
        "IF(id < 10000, NULL, 'Gear') AS category", "IF(id % 3 = 0, 'DE', 'FR') AS country")
    wh = Warehouse.fresh(spark, catalog_prefix=None)
    reach.store_sketches(wh, star)
    got = {(r.grouped_by, r.order_year, r.category, r.country): r.est_customers
           for r in reach.reach_by_grouping(wh.read("reach", "customers")).collect()}
    assert abs(got["", None, None, None] - 10000) < 200 and abs(got["category", None, None, None] - 10000) < 200
    for year in (2023, 2024):
        exact = star.where(f"year(order_date) = {year} and country = 'DE'").select("customer_id").distinct().count()
        assert abs(got["order_year,country", year, None, "DE"] - exact) < exact * 0.02
    assert abs(reach.estimate_customers(wh, "country in ('DE', 'FR') and category = 'Gear'") - 10000) < 200
    assert reach.estimate_customers(wh, "country = 'IT'") == 0
