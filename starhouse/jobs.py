"""Named jobs: each reads the source extract in ``source_dir`` and returns a
DataFrame.

Every job is a function of ``(spark, source_dir)``. Jobs that return a star
table, a cleansed table or a mart compose the whole plan from the source scans
without writing, so Catalyst prunes the columns the result does not need and
pushes filters into the scans. Jobs that load layers write to a new warehouse
folder under the session's shared root (``spark.checkpoint.dir``) and return
the written row counts.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.models import levels
from starhouse.models.churn import churn_propensity
from starhouse.models.forecast import linear_forecast
from starhouse.models.recommend import recommend
from starhouse.models.segments import customer_segments
from starhouse.operators import analytics, basket, export, gate, marts, matching, quality, staging, surveys, waiting
from starhouse.plans import refresh
from starhouse.plans.layers import ALL_SALES, REP_SALES, InMemoryStar, Profile
from starhouse.plans.reach import CustomerReach, most_ordered_products
from starhouse.schemas import ORDER_DETAIL, ORDER_HEADER
from starhouse.session import checkpointed, run_folder, shared_root
from starhouse.sources import load_sources
from starhouse.sources.text import read_text_table, write_text_table
from starhouse.sources.warehouse import Warehouse, counts_frame
from starhouse.streaming.orders import (
    read_fact_append,
    read_table_stream,
    start_daily_revenue,
    start_fact_append,
)


def _star(spark: SparkSession, source_dir: str, profile: Profile = ALL_SALES) -> InMemoryStar:
    return InMemoryStar(load_sources(spark, source_dir), profile)


# Star ------------------------------------------------------------------------


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: accounts with their contact person and addresses."""
    return _star(spark, source_dir).silver["dimcustomer"]


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension: current department group, profile and addresses."""
    return _star(spark, source_dir).silver["dimemployee"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: subcategory name and English description."""
    return _star(spark, source_dir).silver["dimproduct"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per distinct order timestamp."""
    return _star(spark, source_dir).silver["dimdate"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per order line of a known product and customer."""
    return _star(spark, source_dir).silver["factsales"]


# Staging -----------------------------------------------------------------------


def stage_person_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged persons with their display name."""
    return staging.stage_table(load_sources(spark, source_dir), "person")


def stage_current_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open department assignments."""
    return staging.stage_table(load_sources(spark, source_dir), "current_department")


def stage_current_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open standard cost periods."""
    return staging.stage_table(load_sources(spark, source_dir), "current_cost")


def stage_english_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """English product descriptions."""
    return staging.stage_table(load_sources(spark, source_dir), "english_description")


# Cleansing ---------------------------------------------------------------------


def clean_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer dimension (both profiles)."""
    return _star(spark, source_dir).gold["dimcustomer"]


def clean_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with both organisation node and level."""
    return _star(spark, source_dir).gold["dimemployee"]


def clean_employee_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with a node or a level, address packed."""
    return _star(spark, source_dir, REP_SALES).gold["dimemployee"]


def clean_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact line, purchase order number removed."""
    return _star(spark, source_dir).gold["factsales"]


def clean_fact_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with salesperson, purchase order and tracking number."""
    return _star(spark, source_dir, REP_SALES).gold["factsales"]


def clean_product_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension without the discontinued date."""
    return _star(spark, source_dir, REP_SALES).gold["dimproduct"]


# Marts -------------------------------------------------------------------------


def _marts(spark: SparkSession, source_dir: str, profile: Profile) -> dict[str, DataFrame]:
    return _star(spark, source_dir, profile).marts()


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and revenue per order per customer."""
    return _marts(spark, source_dir, ALL_SALES)["customer_lifetime_value"]


def customer_lifetime_value_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer value over representative-sold lines only."""
    return _marts(spark, source_dir, REP_SALES)["customer_lifetime_value"]


def customer_lifetime_value_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer value counting each order's total once."""
    return marts.customer_lifetime_value(_star(spark, source_dir).gold["factsales"], grain="order")


def customer_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without an order in the last 90 days of the data."""
    return _marts(spark, source_dir, ALL_SALES)["customer_churn90"]


def customer_churn_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned customers over representative-sold lines only."""
    return _marts(spark, source_dir, REP_SALES)["customer_churn90"]


def employee_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, mean per line and distinct orders per salesperson."""
    return _marts(spark, source_dir, ALL_SALES)["employee_sales_performance"]


def employee_sales_performance_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salesperson performance in the representative profile."""
    return _marts(spark, source_dir, REP_SALES)["employee_sales_performance"]


def employee_sales_performance_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salesperson performance counting each order once."""
    s = _star(spark, source_dir)
    return marts.employee_sales_performance(s.gold["factsales"], s.gold["dimemployee"], grain="order")


def product_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per product, each line credited with its order total."""
    return _marts(spark, source_dir, ALL_SALES)["product_trends"]


def product_trends_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product sales in the representative profile."""
    return _marts(spark, source_dir, REP_SALES)["product_trends"]


def product_trends_line_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product sales from each line's own amount."""
    s = _star(spark, source_dir)
    return marts.product_trends(
        s.gold["factsales"], s.gold["dimproduct"], amount="LineTotal"
    )


def product_trends_gap_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly product sales with zero rows for months without sales."""
    return marts.product_trends_gap_filled(product_trends(spark, source_dir))


def profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleansed fact line with its order's profit."""
    return _marts(spark, source_dir, ALL_SALES)["profit"]


def profit_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per line in the representative profile."""
    return _marts(spark, source_dir, REP_SALES)["profit"]


def top_customers_by_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 customers with the highest revenue per order."""
    return marts.top_customers(customer_lifetime_value(spark, source_dir))


def top_employees_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 salespeople with the most distinct orders."""
    return marts.top_employees(employee_sales_performance(spark, source_dir))


# Quality -----------------------------------------------------------------------


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null profile of the sales fact."""
    return quality.null_counts(fact_sales(spark, source_dir))


def null_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the sales fact have nulls."""
    return quality.null_flags(fact_sales(spark, source_dir))


def non_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null values per column of the sales fact."""
    return quality.non_null_counts(fact_sales(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line ids found in more than one row."""
    return quality.duplicate_keys(
        load_sources(spark, source_dir)["order_detail"], ["SalesOrderDetailID"]
    )


def key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers, products, employees and orders of the fact."""
    return quality.key_cardinality(fact_sales(spark, source_dir))


def fact_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys without a dimension row, per dimension."""
    s = _star(spark, source_dir).silver
    return quality.fact_key_coverage(
        s["factsales"], s["dimcustomer"], s["dimemployee"], s["dimproduct"], s["dimdate"]
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue of the fact against the customer and product marts.

    The three totals read the same fact lines, so the columns they need are
    checkpointed once and the marts are built from that copy.
    """
    s = _star(spark, source_dir)
    fact = checkpointed(
        s.gold["factsales"].select("SalesOrderID", "CustomerKey", "ProductKey", "OrderDate", "TotalDue")
    )
    return quality.revenue_reconciliation(
        fact,
        marts.customer_lifetime_value(fact),
        marts.product_trends(fact, s.gold["dimproduct"]),
    )


def customer_last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest order and distinct orders per customer."""
    return quality.customer_last_order(fact_sales(spark, source_dir))


def employee_org_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current employees per organisation level."""
    return quality.employee_org_depth(load_sources(spark, source_dir)["employee"])


def fact_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines the fact drops, with the reason, written to a quarantine
    table and read back."""
    src = load_sources(spark, source_dir)
    rejected = quality.fact_rejected_lines(
        src["order_header"], src["order_detail"], src["product"], src["sales_customer"]
    )
    warehouse = _new_warehouse(spark, "quarantine")
    warehouse.write(rejected, "quality", "fact_rejected_lines")
    return warehouse.read("quality", "fact_rejected_lines")


def order_detail_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without exact repeats, with their number of copies,
    written as a bronze table and read back."""
    deduplicated = quality.order_detail_dedup(load_sources(spark, source_dir)["order_detail"])
    warehouse = _new_warehouse(spark, "order-detail-dedup")
    warehouse.write(deduplicated, "bronze", "order_detail_dedup")
    return warehouse.read("bronze", "order_detail_dedup")


def source_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked and failed per rule on references and order amounts; the
    failing rows go to a quarantine table with their rule."""
    src = load_sources(spark, source_dir)
    warehouse = _new_warehouse(spark, "quality-gate")
    warehouse.write(gate.failing_rows(src), "quality", "failing_rows")
    return gate.rule_summary(src, warehouse.read("quality", "failing_rows"))


# Loads and refreshes ---------------------------------------------------------------


def _new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, purpose), prefix=f"w{uuid.uuid4().hex[:10]}_")


def _warehouse(spark: SparkSession, purpose: str, target: str | None) -> Warehouse:
    """The warehouse named ``target``, or a new one without a name.

    A named warehouse is made if absent; a later run replaces the tables it
    writes in the same place. Its tables can be read as ``{target}_gold.profit``
    and so on.
    """
    if target is None:
        return _new_warehouse(spark, purpose)
    if not re.fullmatch(r"[a-z][a-z0-9_]*", target):
        raise ValueError("a target's name has lower-case letters, digits and underscores")
    return Warehouse(spark, f"{shared_root(spark)}/starhouse/targets/{target}", prefix=f"{target}_")


def source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source table read with its declared schema."""
    return quality.source_row_counts(load_sources(spark, source_dir))


def bronze_stage_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stage the sources into a new bronze layer; written row counts."""
    warehouse = _warehouse(spark, "bronze", target)
    return counts_frame(spark, refresh.bronze_stage_load(warehouse, load_sources(spark, source_dir)))


def silver_star_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stage into bronze, then build and write the silver star; its row counts."""
    warehouse = _warehouse(spark, "silver", target)
    refresh.bronze_stage_load(warehouse, load_sources(spark, source_dir))
    return counts_frame(spark, refresh.silver_star_load(warehouse))


def gold_star_cleanse_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bronze and silver loads, then the cleansed gold star; its row counts."""
    warehouse = _warehouse(spark, "gold-star", target)
    refresh.bronze_stage_load(warehouse, load_sources(spark, source_dir))
    refresh.silver_star_load(warehouse)
    return counts_frame(spark, refresh.gold_star_cleanse_load(warehouse))


def gold_marts_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """All layers up to the gold star, then the five marts; their row counts."""
    warehouse = _warehouse(spark, "gold-marts", target)
    refresh.bronze_stage_load(warehouse, load_sources(spark, source_dir))
    refresh.silver_star_load(warehouse)
    refresh.gold_star_cleanse_load(warehouse)
    return counts_frame(spark, refresh.gold_marts_load(warehouse))


def all_sales_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of the all-sales warehouse; row counts of every table."""
    warehouse = _warehouse(spark, "all-sales", target)
    return refresh.refresh(warehouse, load_sources(spark, source_dir), ALL_SALES)


def rep_sales_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of the representative-sales warehouse; row counts."""
    warehouse = _warehouse(spark, "rep-sales", target)
    return refresh.refresh(warehouse, load_sources(spark, source_dir), REP_SALES)


def refresh_target(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Full refresh into the warehouse named ``target``; row counts of what it
    then holds. Other targets stay as they are."""
    warehouse = _warehouse(spark, "all-sales", target)
    refresh.refresh(warehouse, load_sources(spark, source_dir), ALL_SALES)
    bronze, silver, gold = map(warehouse.row_counts, ("bronze", "silver", "gold"))
    return bronze.unionByName(silver).unionByName(gold)


def pseudonymised_sales_export(spark: SparkSession, source_dir: str, secret: str) -> DataFrame:
    """The sales lines with tokens in place of customers and orders, written
    with a customer dimension that has the same tokens and no names."""
    gold = _star(spark, source_dir).gold
    warehouse = _new_warehouse(spark, "sales-export")
    warehouse.write(export.customers(gold["dimcustomer"], secret), "export", "customers")
    warehouse.write(export.sales_lines(gold["factsales"], secret), "export", "sales_lines")
    return warehouse.read("export", "sales_lines")


def layer_row_counts(spark: SparkSession, source_dir: str, layer: str = "gold") -> DataFrame:
    """Row count of each table of ``layer`` after a full refresh."""
    warehouse = _new_warehouse(spark, "layer-counts")
    refresh.refresh(warehouse, load_sources(spark, source_dir), ALL_SALES)
    return warehouse.row_counts(layer)


def layer_text_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension stored as 0x01-delimited text and read back."""
    table = dim_customer(spark, source_dir)
    path = run_folder(spark, "text-export") + "/dimcustomer"
    write_text_table(table, path)
    back = read_text_table(spark, path, table.schema)
    return back.select("CustomerID", "CustomerName", "AddressLine2", "SpatialLocation", "StateProvinceCode")


def product_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months between which a product's number of orders kept its level."""
    return levels.product_level_shifts(fact_sales(spark, source_dir))


def fact_sales_by_year_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact written with one folder per order year, read back."""
    warehouse = _new_warehouse(spark, "fact-by-year")
    fact = fact_sales(spark, source_dir).withColumn("OrderYear", F.year("OrderDate"))
    warehouse.write(fact, "silver", "factsales_by_year", partition_by=["OrderYear"])
    return warehouse.read("silver", "factsales_by_year").select(
        "SalesOrderID", "SalesOrderNumber", "ProductKey", "OrderDate", "LineTotal", "OrderYear"
    )


# Analytics -------------------------------------------------------------------------


def sales_rollup_territory_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals by territory and month with all subtotals."""
    return analytics.sales_rollup_territory_month(load_sources(spark, source_dir)["order_header"])


def salesperson_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue rank of each salesperson."""
    src = load_sources(spark, source_dir)
    return analytics.salesperson_monthly_rank(src["order_header"], src["employee"])


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    src = load_sources(spark, source_dir)
    return analytics.customer_rfm_segments(src["order_header"], src["sales_customer"])


def product_margin_asof_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and as-of standard cost per product."""
    src = load_sources(spark, source_dir)
    return analytics.product_margin_asof_cost(
        _star(spark, source_dir).silver["factsales"], src["product_cost_history"]
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first orders and their later activity."""
    src = load_sources(spark, source_dir)
    return analytics.customer_cohort_retention(src["order_header"], src["sales_customer"])


def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the highest line revenue in each month."""
    return analytics.top_products_per_month(fact_sales(spark, source_dir))


def year_over_year_product_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly line revenue per product and its change from the year before."""
    return analytics.year_over_year_product_growth(fact_sales(spark, source_dir))


def order_line_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's share of its order's line total."""
    return analytics.order_line_share(load_sources(spark, source_dir)["order_detail"])


def late_order_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-dated orders: dated well before the order with the next lower id."""
    return analytics.late_order_revisions(load_sources(spark, source_dir)["order_header"])


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return analytics.approx_distinct_customers_monthly(load_sources(spark, source_dir)["order_header"])


def customer_reach(spark: SparkSession, source_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct customers of every period of whole months, and those who bought
    both of the two most ordered products, from daily summaries that are stored
    in the folder ``summaries``, by default a new one."""
    source = load_sources(spark, source_dir)
    orders = source["order_header"], source["order_detail"]
    reach = CustomerReach(spark, summaries or run_folder(spark, "customer-reach"))
    reach.add(*orders)
    first, second = (most_ordered_products(*orders) + [None, None])[:2]
    return reach.by_period(first, second)


def reorder_waiting_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders not yet followed by another, by days since the order."""
    return waiting.reorder_waiting_time(load_sources(spark, source_dir)["order_header"])


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order totals per territory."""
    return analytics.approx_order_value_quantiles(load_sources(spark, source_dir)["order_header"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines."""
    return analytics.top_products_by_lines(load_sources(spark, source_dir)["order_detail"])


def shipping_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and maximum days from order to shipment per month."""
    return analytics.shipping_lead_time(load_sources(spark, source_dir)["order_header"])


def customer_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per month by online flag and presence of a purchase order."""
    return analytics.customer_payment_mix(load_sources(spark, source_dir)["order_header"])


def employee_department_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days each employee spent in each department."""
    src = load_sources(spark, source_dir)
    return analytics.employee_department_tenure(src["department_history"], src["order_header"])


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped late or still open past their due date."""
    return analytics.late_shipments(load_sources(spark, source_dir)["order_header"])


def customer_survey_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's survey answers beside its orders and revenue."""
    src = load_sources(spark, source_dir)
    return surveys.customer_survey_profile(src["sales_customer"], src["person"], src["order_header"])


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that never placed an order."""
    src = load_sources(spark, source_dir)
    return analytics.customers_without_orders(src["sales_customer"], src["order_header"])


# Streaming ----------------------------------------------------------------------


def streaming_daily_revenue(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Order headers streamed from the extract folder into running daily totals.

    Runs the stream until every available file is processed and returns the
    totals table it maintains. ``target`` is the folder of the table and of the
    stream's progress: a later run with the same one takes in new files only.
    """
    folder = target or run_folder(spark, "daily-revenue")
    headers = read_table_stream(spark, source_dir, "order_header", ORDER_HEADER)
    start_daily_revenue(headers, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/table")


def streaming_fact_append(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Order lines streamed from the extract folder, joined to headers and
    checked against products and customers, appended to a fact table.

    ``target`` is the folder of the table and of the stream's progress: a later
    run with the same one appends new lines only.
    """
    table = lambda name: lambda: load_sources(spark, source_dir)[name]
    folder = target or run_folder(spark, "fact-append")
    lines = read_table_stream(spark, source_dir, "order_detail", ORDER_DETAIL)
    start_fact_append(
        lines, table("order_header"), table("product"), table("sales_customer"),
        f"{folder}/table", f"{folder}/checkpoint",
    ).awaitTermination()
    return read_fact_append(spark, f"{folder}/table")


# Baskets and matching ------------------------------------------------------------


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets bought together in at least 1% of orders."""
    return basket.frequent_product_sets(load_sources(spark, source_dir)["order_detail"])


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least 20 orders, with confidence."""
    src = load_sources(spark, source_dir)
    return basket.product_pair_affinity(src["order_detail"], src["product"])


def person_duplicate_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons that are likely the same individual."""
    src = load_sources(spark, source_dir)
    return matching.person_duplicates(src["person"], src["entity_address"], src["postal_address"])


# Models --------------------------------------------------------------------------


def churn_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of placing no order next quarter."""
    return churn_propensity(fact_sales(spark, source_dir))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments by k-means on recency, frequency and spend."""
    src = load_sources(spark, source_dir)
    return customer_segments(src["order_header"], src["sales_customer"])


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecast for the next three months per territory."""
    return linear_forecast(load_sources(spark, source_dir)["order_header"])


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five new products per customer, from products bought together."""
    return recommend(fact_sales(spark, source_dir))


def customer_value_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per customer and sales territory."""
    src = load_sources(spark, source_dir)
    return analytics.customer_value_by_territory(src["order_header"], src["sales_customer"])


def product_subcategory_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly line revenue and quantity per product subcategory."""
    return analytics.product_subcategory_trends(
        fact_sales(spark, source_dir), load_sources(spark, source_dir)["product"]
    )


def customer_rejected_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts the customer dimension drops, with the reason."""
    src = load_sources(spark, source_dir)
    return quality.customer_rejected_accounts(
        src["sales_customer"], src["person"], src["entity_address"], src["postal_address"], src["state_province"]
    )


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and shipped share per month and order status."""
    return analytics.order_status_funnel(load_sources(spark, source_dir)["order_header"])


# Staged tables and building blocks -------------------------------------------------


def stage_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged accounts: the five customer columns the star uses."""
    return staging.stage_table(load_sources(spark, source_dir), "customer")


def stage_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged postal addresses."""
    return staging.stage_table(load_sources(spark, source_dir), "address")


def stage_entity_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged person-to-address links, repeated links kept."""
    return staging.stage_table(load_sources(spark, source_dir), "entity_address")


def stage_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged states with the state's name renamed to stateName."""
    return staging.stage_table(load_sources(spark, source_dir), "state")


def stage_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged employees: the fourteen columns the star uses."""
    return staging.stage_table(load_sources(spark, source_dir), "employee")


def stage_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products with productName and subCategoryName."""
    return staging.stage_table(load_sources(spark, source_dir), "product")


def stage_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order headers."""
    return staging.stage_table(load_sources(spark, source_dir), "order_header")


def stage_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines, repeated lines kept."""
    return staging.stage_table(load_sources(spark, source_dir), "order_detail")


def employees_with_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees named as salesperson on at least one order (a semi join)."""
    src = load_sources(spark, source_dir)
    sellers = src["order_header"].select(F.col("SalesPersonID").alias("BusinessEntityID"))
    return src["employee"].join(sellers, "BusinessEntityID", "left_semi").select(
        "BusinessEntityID", "NationalIDNumber", "JobTitle"
    )


def order_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct calendar years of order dates."""
    header = load_sources(spark, source_dir)["order_header"]
    return header.select(F.year("OrderDate").alias("OrderYear")).where(F.col("OrderYear").isNotNull()).distinct()


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the order headers and of those with a salesperson and a
    purchase order number."""
    header = load_sources(spark, source_dir)["order_header"]
    return header.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("SalesPersonID").alias("with_salesperson"),
        F.count("PurchaseOrderNumber").alias("with_purchase_order"),
    )


def date_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows of the date dimension in DateKey order."""
    return quality.first_rows(dim_date(spark, source_dir), 5, ["DateKey"])
