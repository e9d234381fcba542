"""Physical plans: filters reach the scans, no Python runs per row, one scan
per null profile, and joins to small lookups avoid shuffling the fact."""

from starhouse import jobs
from starhouse.operators import marts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filters_are_pushed_into_the_scan(spark, small_dir):
    text = plan(jobs.stage_current_cost(spark, small_dir))
    assert "PushedFilters: [IsNull(EndDate)]" in text
    assert "ReadSchema: struct<ProductID:bigint,EndDate:timestamp_ntz,StandardCost:decimal(19,4)>" in text


def test_marts_prune_columns_and_use_no_python(spark, small_dir):
    for job in (jobs.customer_lifetime_value, jobs.employee_sales_performance, jobs.product_trends,
                jobs.customer_churn, jobs.profit):
        text = plan(job(spark, small_dir))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEval" not in text
    clv = plan(jobs.customer_lifetime_value(spark, small_dir))
    assert "Comment" not in clv
    assert "Demographics" not in clv


def test_null_profile_scans_the_table_once(spark, small_dir):
    text = plan(jobs.null_counts(spark, small_dir))
    assert text.count("Scan parquet") == plan(jobs.fact_sales(spark, small_dir)).count("Scan parquet")


def test_product_trends_aggregates_before_joining_products(spark):
    fact = spark.range(9).selectExpr("id AS ProductKey", "timestamp_ntz'2024-01-05 10:00:00' AS OrderDate", "1.0 AS TotalDue")
    products = spark.range(9).selectExpr("id AS ProductID", "'x' AS productName")
    text = marts.product_trends(fact, products)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join") == 1
    assert text[text.find("Join") :].count("Aggregate") == 2
