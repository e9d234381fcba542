"""Pairs of (job, DuckDB statement) checked against each other."""

from starhouse import jobs
from starhouse.operators import analytics_sql, marts_sql, quality_sql, star_sql
from starhouse.plans import refresh_sql


def _pairs(module, names):
    return {n: (getattr(jobs, n), getattr(module, n.upper() + "_SQL")) for n in names}


QUERY_STATEMENTS = {
    **_pairs(star_sql, [
        "fact_sales", "dim_customer", "dim_employee", "dim_product", "dim_date",
        "clean_customer", "clean_employee", "clean_employee_rep", "clean_fact",
        "clean_fact_rep", "clean_product_rep", "stage_person_names",
        "stage_current_department", "stage_current_cost", "stage_english_descriptions",
        "stage_customer", "stage_address", "stage_entity_address", "stage_state", "stage_employee",
        "stage_product", "stage_order_header", "stage_order_detail", "employees_with_sales",
        "order_years", "order_counts", "date_preview",
    ]),
    **_pairs(marts_sql, [
        "customer_lifetime_value", "customer_lifetime_value_rep",
        "customer_lifetime_value_order_grain", "customer_churn", "customer_churn_rep",
        "employee_sales_performance", "employee_sales_performance_rep",
        "employee_sales_performance_order_grain", "product_trends", "product_trends_rep",
        "product_trends_line_amount", "product_trends_gap_filled", "profit", "profit_rep",
        "top_customers_by_clv", "top_employees_by_orders",
    ]),
    **_pairs(quality_sql, [
        "null_counts", "null_flags", "non_null_counts", "duplicate_keys", "key_cardinality",
        "fact_key_coverage", "revenue_reconciliation", "customer_last_order",
        "fact_rejected_lines", "order_detail_dedup", "customer_rejected_accounts",
        "source_quality_gate",
    ]),
    **_pairs(analytics_sql, [
        "sales_rollup_territory_month", "salesperson_monthly_rank", "customer_rfm_segments",
        "product_margin_asof_cost", "customer_cohort_retention", "top_products_per_month",
        "year_over_year_product_growth", "order_line_share", "late_order_revisions",
        "shipping_lead_time", "late_shipments", "customers_without_orders",
        "employee_org_depth", "customer_value_by_territory", "product_subcategory_trends",
        "order_status_funnel", "customer_survey_profile", "reorder_waiting_time",
    ]),
    **_pairs(refresh_sql, ["source_extract", "layer_text_export", "fact_sales_by_year_write"]),
}

LOAD_STATEMENTS = _pairs(refresh_sql, [
    "bronze_stage_load", "silver_star_load", "gold_star_cleanse_load", "gold_marts_load",
    "all_sales_refresh", "rep_sales_refresh", "layer_row_counts",
])

SORTED_RESULTS = {
    "product_trends", "product_trends_rep", "product_trends_line_amount",
    "product_trends_gap_filled",
}
