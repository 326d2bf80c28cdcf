"""Quality checks and audits by worked cases; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.plans import quality
from salesmart.schemas import BRONZE_DDL

START = dt.datetime(2024, 1, 1)
ROWS = {
    "crm_cust_info": [(1, "CR1", "A", "B", "S", "M", dt.date(2024, 1, 1)), (2, "CR2", "A", "B", "S", " f", None),
                      (3, "CR3", "A", "B", "S", "Male", None), (4, "CR4", "A", "B", "S", None, None)],
    "crm_prd_info": [(1, "OW-HT-P1", "a", 1, "M", START, None), (2, "OW-HT-P2", "b", 1, "M", START, None),
                     (3, "OW-HT-P2", "b", 1, "M", START + dt.timedelta(9), None), (4, "XX-XX-P3", "c", 1, "M", START, None)],
    "crm_sales_details": [("SO1", "P1", 1, 20240101, 20240102, 20240103, *line) for line in (
        (10, 2, 5), (9, 2, 5), (9, 2, 5), (None, 2, 5), (10, 0, 5), (7, 2, None), (-6, 2, -3))],
    "erp_loc_a101": [("CR-1", " de"), ("CR-2", "USA"), ("CR-3", " France "), ("CR-4", ""), ("CR-5", None), ("CR-6", None)],
    "erp_cust_az12": [("NASCR1", None, "f"), ("CR3", None, " FEMALE "), ("CR4", None, "?")],
    "erp_px_cat_g1v2": [("OW_HT", "Outer", "Hats", "No"), ("OW_HT", "Outer", "hats", "No")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("checks")
    for table, rows in ROWS.items():
        spark.createDataFrame(rows, BRONZE_DDL[table]).write.parquet(str(root / f"{table}.parquet"))
    return str(root)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_inconsistent_sales_beside_their_repairs(spark, folder):
    assert found(quality.sales_consistency_report(spark, folder)) == {
        (9, 2, 5, 10, 5), (None, 2, 5, 5, 5), (10, 0, 5, 0, 5), (7, 2, None, None, 3), (-6, 2, -3, 6, -3)}


def test_current_versions_multiplied_by_the_category_lookup(spark, folder):
    assert found(quality.current_version_uniqueness(spark, folder)) == {("P1", 2), ("P2", 2)}


def test_raw_values_beside_standard_values(spark, folder):
    assert found(quality.gender_mapping_audit(spark, folder)) == {
        ("erp", "f", "Female", 1), ("erp", " FEMALE ", "Female", 1), ("erp", "?", "n/a", 1),
        ("crm", "M", "Male", 1), ("crm", " f", "Female", 1), ("crm", "Male", "n/a", 1), ("crm", None, "n/a", 1)}
    assert found(quality.country_mapping_audit(spark, folder)) == {
        (" de", "Germany", 1), ("USA", "United States", 1), (" France ", "France", 1), ("", "n/a", 1), (None, "n/a", 2)}


def test_crm_gender_wins_unless_unknown(spark, folder):
    assert found(quality.gender_precedence_audit(spark, folder)) == {
        ("Male", "Female", "Male"), ("Female", None, "Female"), ("n/a", "Female", "Female"), ("n/a", "n/a", "n/a")}


def test_scorecard_counts_every_check(spark, folder):
    for row in quality.quality_scorecard(spark, folder).collect():
        n = quality.SCORECARD_CHECKS[row["check_name"]](spark, folder).count()
        assert (row["findings"], row["passed"]) == (n, n == 0)


def test_erp_customers_without_a_crm_number(spark, tmp_path):
    ids = ["NASCR1", "CR1", "nasCR1", "NASCR9", "NASCR9", "CR8"]
    spark.createDataFrame([(i, None, None) for i in ids], BRONZE_DDL["erp_cust_az12"]).write.parquet(
        str(tmp_path / "erp_cust_az12.parquet"))
    spark.createDataFrame(ROWS["crm_cust_info"], BRONZE_DDL["crm_cust_info"]).write.parquet(
        str(tmp_path / "crm_cust_info.parquet"))
    assert found(quality.erp_customers_not_in_crm(spark, str(tmp_path))) == {("nasCR1", 1), ("CR9", 2), ("CR8", 1)}
