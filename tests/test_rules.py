"""Hand-worked cases for the cleaning rules and table builders."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart import functions as R
from salesmart.operators import keys_not_in
from salesmart.plans import silver as S

D = dt.date

REPAIR_CASES = [
    # sales, quantity, price, sales out, price out, corrected sales
    (10, 1, 10, 10, 10, 10),
    (20, 2, 10, 10, 10, 20),
    (25, 2, 10, 20, 10, 20),
    (-20, 2, 10, 20, 10, 20),
    (None, 2, 10, 10, 10, 20),
    (20, None, 10, 10, 10, 20),
    (20, 0, 10, 0, 10, 0),
    (20, 2, None, None, 10, 20),
    (20, 2, 0, 0, 10, 20),
    (20, 2, -10, 20, 10, 20),
    (30, 2, -10, 20, 15, 30),
    (None, 2, -10, 20, None, 20),
    (7, 2, None, None, 3, 6),
    (-7, 2, None, None, -3, -6),
    (20, 0, None, None, None, 20),
]


def test_sales_and_price_repairs(spark):
    df = spark.createDataFrame([c[:3] for c in REPAIR_CASES], "s int, q int, p int")
    out = df.select("s", "q", "p", R.repaired_sales("s", "q", "p"),
                    R.repaired_price("s", "q", "p"), R.corrected_sales("s", "q", "p")).collect()
    assert sorted(map(tuple, out), key=str) == sorted(REPAIR_CASES, key=str)


@pytest.mark.parametrize("rule,raw,expected", [
    (R.marital_status, [" s", "M", "Single", None], ["Single", "Married", "n/a", "n/a"]),
    (R.gender_code, [" male ", "f", "Male"], ["n/a", "Female", "n/a"]),
    (R.gender_synonym, [" male ", "FEMALE", "x", None], ["Male", "Female", "n/a", "n/a"]),
    (R.product_line_name, ["S ", "r", "X", None], ["Other Sales", "Road", "n/a", "n/a"]),
    (R.country_name, [" de", "usa", " ", " france ", None, "\tUS"],
     ["Germany", "United States", "n/a", "france", "n/a", "\tUS"]),
])
def test_code_decoding(spark, rule, raw, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(rule("v")).collect()]
    assert got == expected


def test_key_rules(spark):
    df = spark.createDataFrame([("AA-BB-X-1",), ("AA-B",), ("NASCU1",), ("nasCU1",),
                                ("NASNAS1",), ("C-U-1",)], "k string")
    rows = df.select("k", R.category_id("k").alias("c"), R.product_number("k").alias("n"),
                     R.strip_prefix("k", "NAS").alias("s"),
                     R.remove_all("k", "-").alias("r")).collect()
    by = {r["k"]: r for r in rows}
    assert (by["AA-BB-X-1"]["c"], by["AA-BB-X-1"]["n"]) == ("AA_BB", "X-1")
    assert (by["AA-B"]["c"], by["AA-B"]["n"]) == ("AA_B", "")
    assert [by[k]["s"] for k in ("NASCU1", "nasCU1", "NASNAS1")] == ["CU1", "nasCU1", "NAS1"]
    assert by["C-U-1"]["r"] == "CU1"


def test_integer_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (None,), (-20250101,)], "d int")
    got = [r[0] for r in df.select(R.int_date("d")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None]
    # Eight characters that are not a calendar date (a sign counts) fail the strict parse.
    for value in (20230231, -2025010):
        bad = spark.createDataFrame([(value,)], "d int")
        with pytest.raises(Exception):
            bad.select(R.int_date("d")).collect()
        assert bad.select(R.int_date("d", strict=False)).first()[0] is None


def test_future_birth_dates_are_nulled(spark):
    as_of = D(2026, 1, 1)
    df = spark.createDataFrame([("NASCU1", as_of, "M"), ("CU2", D(2026, 1, 2), "F"),
                                ("CU3", D(1910, 1, 1), None)], "cid string, bdate date, gen string")
    out = {r["cid"]: r["bdate"] for r in S.clean_demographics(df, as_of).collect()}
    assert out == {"CU1": as_of, "CU2": None, "CU3": D(1910, 1, 1)}


def _cust(rows):
    return [(*r, ) for r in rows]


CUST_DDL = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date")


def test_latest_customer_record_null_date_wins(spark):
    rows = [(1, "K1", " Ann ", "Lee", "m", "f", D(2020, 1, 1)),
            (1, "K1", "Ann", "Lee", "s", "m", D(2021, 1, 1)),
            (1, "K1", "Ann", "Lee", "x", "x", None),
            (None, "K9", "No", "Id", "S", "M", D(2020, 1, 1))]
    out = S.clean_customers(spark.createDataFrame(rows, CUST_DDL)).collect()
    assert len(out) == 1
    assert out[0]["cst_create_date"] is None and out[0]["cst_marital_status"] == "n/a"


def test_latest_customer_record_trims_names(spark):
    rows = [(2, "K2", "\tBo ", " Kim", " s", "F", D(2020, 1, 1))]
    r = S.clean_customers(spark.createDataFrame(rows, CUST_DDL)).first()
    assert (r["cst_firstname"], r["cst_lastname"], r["cst_marital_status"], r["cst_gndr"]) == \
        ("\tBo", "Kim", "Single", "Female")


PRD_DDL = ("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
           "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")


def test_version_end_dates(spark):
    t = dt.datetime
    rows = [(1, "AA-BB-X", "a", None, "M ", t(2020, 1, 1), None),
            (2, "AA-BB-X", "a", 5, "r", t(2020, 3, 1, 10, 30), t(1990, 1, 1)),
            (3, "CC-DD-Y", "b", 1, None, t(2020, 1, 1), None),
            (4, "CC-DD-Y", "b", 1, None, t(2020, 1, 1), None),
            (5, "EE-FF-Z", "c", 1, None, t(2020, 1, 1), None),
            (6, "EE-FF-Z", "c", 1, None, None, None)]
    out = {r["prd_id"]: r for r in S.clean_products(spark.createDataFrame(rows, PRD_DDL)).collect()}
    assert out[1]["prd_end_dt"] == D(2020, 2, 29) and out[2]["prd_end_dt"] is None
    assert out[3]["prd_end_dt"] == D(2019, 12, 31) and out[4]["prd_end_dt"] is None
    assert out[5]["prd_end_dt"] is None and out[6]["prd_end_dt"] is None
    assert out[1]["prd_cost"] == 0 and out[1]["prd_line"] == "Mountain"
    assert out[2]["prd_start_dt"] == D(2020, 3, 1)


@pytest.mark.parametrize("right,expected", [
    (["a"], ["b"]),
    (["a", None], []),
    ([], ["a", "b", None]),
])
def test_not_in_null_semantics(spark, right, expected):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    r = spark.createDataFrame([(v,) for v in right], "k string")
    got = [x["k"] for x in keys_not_in(left, "k", r, "k").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_negative_eight_character_dates(spark):
    from salesmart import functions as rules
    df = spark.createDataFrame([(-1008888,)], "d int")
    assert df.select(rules.int_date("d", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="not a calendar date"):
        df.select(rules.int_date("d")).collect()
