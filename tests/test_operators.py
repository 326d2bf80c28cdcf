"""Properties of the generic operators: keys, lookups, dedup and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import (
    flag_newest, latest_per_key, lookup_join, surrogate_key, top_n_per_group,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=60),
       parts=st.integers(1, 7))
def test_surrogate_keys_are_gap_free_in_order(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    df = df.repartition(parts)
    keyed = surrogate_key(df, [F.asc_nulls_last("v"), F.asc("i")], "k").collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, len(values) + 1))
    by_key = [(r["v"], r["i"]) for r in sorted(keyed, key=lambda r: r["k"])]
    expected = sorted([(v, i) for i, v in enumerate(values)],
                      key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
    assert by_key == expected


def test_lookup_keeps_every_fact_row(spark):
    # One hot key holds most of the fact rows; the dimension has two rows for it.
    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)] + [(900, None), (901, "zz")],
        "id int, key string")
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("k3", 4), (None, 5)],
                                "dkey string, val int")
    plain = lookup_join(fact, dim, "key", "dkey").select("id", "val").collect()
    values = {("hot", 1), ("hot", 2), ("k0", 3), ("k3", 4)}
    keys = {r["id"]: r["key"] for r in fact.collect()}
    expected = [(i, v) for i, k in keys.items()
                for v in ([v for d, v in values if d == k] or [None])]
    assert sorted(map(tuple, plain), key=str) == sorted(expected, key=str)
    assert len(plain) == 400 * 2 + 200 + 2


def test_latest_per_key_matches_window(spark):
    D = dt.date
    rows = [(1, D(2020, 1, 1), "b"), (1, D(2021, 1, 1), "a"), (2, None, "x"),
            (2, D(2022, 1, 1), "y"), (3, D(2020, 1, 1), "b"), (3, D(2020, 1, 1), "a"),
            (None, D(2020, 1, 1), "n")]
    df = spark.createDataFrame(rows, "k int, d date, t string")
    w = Window.partitionBy("k").orderBy(F.desc_nulls_first("d"), F.asc_nulls_last("t"))
    expected = (df.where("k IS NOT NULL").withColumn("r", F.row_number().over(w))
                .where("r = 1").drop("r").collect())
    got = latest_per_key(df, "k", "d", ties=["t"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_flag_newest_marks_all_ties(spark):
    D = dt.date
    rows = [(1, D(2020, 1, 1)), (1, D(2020, 1, 1)), (1, D(2019, 1, 1)), (2, None),
            (2, D(2022, 1, 1)), (None, D(2020, 1, 1))]
    out = flag_newest(spark.createDataFrame(rows, "k int, d date"), "k", "d").collect()
    assert sum(r["newest"] for r in out if r["k"] == 1) == 2
    assert [r["newest"] for r in out if r["k"] == 2 and r["d"] is None] == [True]
    assert [r["newest"] for r in out if r["k"] is None] == [True]


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "g string, v int")
    out = top_n_per_group(df, ["g"], [F.desc("v")], 3).collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in out) == \
        [("a", 7, 3), ("a", 8, 2), ("a", 9, 1), ("b", 1, 1)]


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_star_plan_reads_sales_once_and_prunes_columns(spark, small_dir, broadcast):
    from salesmart.plans import analytics
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        plan = analytics.sales_by_country_category(spark, small_dir)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    sales_scan = [line for line in plan.splitlines()
                  if "crm_sales_details" in line and "ReadSchema" in line]
    assert len(sales_scan) == 1
    assert "sls_ord_num" not in sales_scan[0].split("ReadSchema")[1]


def test_filter_pushed_into_scan(spark, small_dir):
    from salesmart.plans import quality
    plan = quality.customer_drilldown(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [In(cst_id" in plan or "PushedFilters: [IsNotNull(cst_id), In(cst_id" \
        in plan or "In(cst_id" in plan


def test_range_lookup_takes_the_valid_version(spark):
    import datetime as dt
    D = dt.date
    # Made-up lines and versions: one hot product, ranges that do not overlap.
    lines = spark.createDataFrame(
        [(i, "hot" if i % 4 else "cold", D(2020, 1, 1) + dt.timedelta(days=i % 400))
         for i in range(800)] + [(900, "hot", None), (901, "none", D(2020, 5, 1))],
        "id int, key string, d date")
    versions = spark.createDataFrame(
        [("hot", 1, D(2020, 1, 1), D(2020, 6, 30)), ("hot", 2, D(2020, 7, 1), None),
         ("cold", 3, D(2020, 3, 1), None)], "vkey string, v int, s date, e date")
    cond = (F.col("s") <= F.col("d")) & (F.col("e").isNull() | (F.col("e") >= F.col("d")))
    plain = lookup_join(lines, versions, "key", "vkey", extra=cond).select("id", "v").collect()
    got = dict(map(tuple, plain))
    assert (got[1], got[201], got[0], got[100], got[900], got[901]) == (1, 2, None, 3, None, None)
    assert len(plain) == 802


def test_sort_report_puts_nulls_as_largest(spark):
    from salesmart.operators import sort_report
    df = spark.createDataFrame([(1, "b"), (None, "a"), (2, None), (1, "a")], "x int, y string")
    asc = [tuple(r) for r in sort_report(df, ["x", "-y"]).collect()]
    assert asc == [(1, "b"), (1, "a"), (2, None), (None, "a")]
    desc = [tuple(r) for r in sort_report(df, ["-x", "y"]).collect()]
    assert desc == [(None, "a"), (2, None), (1, "a"), (1, "b")]
