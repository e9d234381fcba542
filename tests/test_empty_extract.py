"""Jobs on an extract whose tables have no rows return empty results."""

import os

import pyarrow.parquet as pq
import pytest

from starhouse import jobs
from starhouse.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, tiny_dir):
    folder = tmp_path_factory.mktemp("empty-extract")
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(os.path.join(tiny_dir, f"{name}.parquet")).slice(0, 0)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", [
    "customer_lifetime_value", "customer_churn", "employee_sales_performance", "product_trends",
    "product_trends_gap_filled", "sales_rollup_territory_month", "customer_rfm_segments",
    "late_order_revisions", "streaming_fact_append", "streaming_daily_revenue",
    "churn_propensity_model", "customer_segments_kmeans", "frequent_product_sets",
    "customer_reach", "reorder_waiting_time", "product_level_shifts",
])
def test_job_on_empty_extract_returns_no_rows(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == 0


def test_counts_on_empty_extract_are_zero(spark, empty_dir):
    assert {r.row_count for r in jobs.source_extract(spark, empty_dir).collect()} == {0}
    assert {r.null_count for r in jobs.null_counts(spark, empty_dir).collect()} == {0}


def test_refresh_of_an_empty_extract_writes_tables(spark, empty_dir):
    written = {r.table_name: r.row_count for r in jobs.silver_star_load(spark, empty_dir, "empty_test").collect()}
    assert set(written.values()) == {0}
    assert spark.table("empty_test_quality.silver_null_counts").where("null_count > 0").count() == 0
