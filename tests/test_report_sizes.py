"""Reports with about as many groups as order lines; all rows are made up for the test."""

from __future__ import annotations

import pytest
from salesmart.plans import analytics
from salesmart.schemas import BRONZE_DDL

LINES = [("SO1", "P1", 1, 20240102, None, None, 10, 1, 10), ("SO1", "P1", 2, 20240101, None, None, 20, 2, 10),
         ("SO1", "P2", 1, None, None, None, 10, 1, 10), ("SO1", "P2", 1, None, None, None, 10, 1, 10),
         ("SO2", "P1", None, None, None, None, 5, None, 5), ("SO3", "P1", 1, 20240103, None, None, 10, 1, 10)]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(LINES, BRONZE_DDL["crm_sales_details"]).write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    spark.createDataFrame([(i, f"CR{i}", None, None, None, None, None) for i in (1, 2)], BRONZE_DDL["crm_cust_info"]).write.parquet(
        str(tmp_path / "crm_cust_info.parquet"))
    return str(tmp_path)


def in_bounded_tasks(df):
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_orders_of_customers_are_counted_in_tasks_of_bounded_size(spark, folder):
    top = analytics.top_customers(spark, folder)
    assert in_bounded_tasks(top)
    assert [tuple(r) for r in top.collect()] == [(1, 1, 40, 2, 4), (2, 2, 20, 1, 1)]


def test_order_totals_count_products_and_customers_once(spark, folder):
    totals = analytics.order_totals(spark, folder)
    assert in_bounded_tasks(totals)
    assert {(r.order_number, r.line_count, r.quantity, r.sales_amount, str(r.order_date), r.customer_count, r.product_count)
            for r in totals.collect()} == {("SO1", 4, 5, 50, "2024-01-01", 2, 2), ("SO2", 1, None, 5, "None", 0, 1),
                                           ("SO3", 1, 1, 10, "2024-01-03", 1, 1)}
