"""Sales analytics over the order headers, order lines and the star.

Measures are computed with grouped aggregates (partial aggregation before
every shuffle, so a hot customer or product is combined map-side). A top-k
within a month uses a window partitioned by month with a rank filter, which
Spark turns into a per-task group limit ahead of the shuffle; full ranks
within a month come from range-partitioned global positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import month_start
from starhouse.operators.ordering import ntile_of, with_position
from starhouse.session import checkpointed

MONEY_SUM = "decimal(29,4)"


def sales_rollup_territory_month(order_header: DataFrame) -> DataFrame:
    """Order count and revenue by territory and month, with subtotals per
    territory, per month and overall (a cube over the two keys).

    ``level`` tells the groups apart, so a null territory stays its own group.
    """
    cubed = (
        order_header.select("TerritoryID", month_start("OrderDate").alias("month"), "TotalDue")
        .cube("TerritoryID", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("TotalDue").cast(MONEY_SUM).alias("revenue"),
            F.grouping_id("TerritoryID", "month").alias("_g"),
        )
    )
    level = (
        F.when(F.col("_g") == 0, "territory_month")
        .when(F.col("_g") == 1, "territory")
        .when(F.col("_g") == 2, "month")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "TerritoryID", "month", "orders", "revenue")


def dense_rank_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``df`` with the dense rank of ``value`` (highest first) within each
    ``group``, without gathering a group into one task.

    The distinct (group, value) pairs get global positions in the order
    group, value descending; a value's dense rank is its position minus the
    first position of its group, plus one.
    """
    values = df.select(group, value).distinct()
    placed = with_position(values, F.asc_nulls_first(group), F.desc_nulls_last(value), name="_p")
    firsts = placed.groupBy(F.col(group).alias("_g")).agg(F.min("_p").alias("_first"))
    ranks = placed.join(firsts, placed[group].eqNullSafe(firsts["_g"])).select(
        F.col(group).alias("_rg"),
        F.col(value).alias("_rv"),
        (F.col("_p") - F.col("_first") + 1).cast("int").alias(name),
    )
    matched = df[group].eqNullSafe(ranks["_rg"]) & df[value].eqNullSafe(ranks["_rv"])
    return df.join(ranks, matched, "left").drop("_rg", "_rv")


def salesperson_monthly_rank(order_header: DataFrame, employee: DataFrame) -> DataFrame:
    """Monthly revenue and order count per known salesperson, with the dense
    rank of the revenue among all salespeople that month.

    The rank is computed from global positions of the distinct monthly
    revenues, so a month with very many salespeople is spread over tasks.
    """
    staff = employee.select(F.col("BusinessEntityID").alias("SalesPersonID"))
    monthly = (
        order_header.join(staff, "SalesPersonID", "left_semi")
        .groupBy("SalesPersonID", month_start("OrderDate").alias("month"))
        .agg(
            F.sum("TotalDue").cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    return dense_rank_within(monthly, "month", "revenue", "rank_in_month").select(
        "SalesPersonID", "month", "revenue", "orders", "rank_in_month"
    )


def _whole_days(start, end):
    """Whole days elapsed from ``start`` to ``end`` (truncated)."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def customer_rfm_segments(order_header: DataFrame, customer: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5.

    Orders of unknown customers are ignored. The reference time is the latest
    OrderDate of the remaining orders. A score is the quintile (SQL NTILE) of
    the measure over all customers, 5 for the most recent, most frequent and
    highest spending, with equal measures ordered by CustomerID ascending.
    Positions come from a range-partitioned sort, not a one-task window.
    """
    orders = order_header.join(customer.select("CustomerID"), "CustomerID", "left_semi")
    per_customer = orders.groupBy("CustomerID").agg(
        F.max("OrderDate").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("TotalDue").cast(MONEY_SUM).alias("monetary"),
    )
    reference = per_customer.select(F.max("_last")).scalar()
    measures = checkpointed(
        per_customer.select(
            "CustomerID",
            _whole_days(F.col("_last"), reference).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    total = measures.select(F.count(F.lit(1))).scalar()
    r = with_position(measures, F.desc("recency_days"), F.asc("CustomerID"), name="_p").select(
        "CustomerID", ntile_of("_p", total, 5).alias("r_score")
    )
    f = with_position(measures, F.asc("frequency"), F.asc("CustomerID"), name="_p").select(
        "CustomerID", ntile_of("_p", total, 5).alias("f_score")
    )
    m = with_position(measures, F.asc("monetary"), F.asc("CustomerID"), name="_p").select(
        "CustomerID", ntile_of("_p", total, 5).alias("m_score")
    )
    return (
        measures.join(r, "CustomerID")
        .join(f, "CustomerID")
        .join(m, "CustomerID")
        .select("CustomerID", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    )


def product_margin_asof_cost(fact: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Line revenue and cost per product and month, each line costed at the
    standard cost valid on its order date.

    The valid cost row has StartDate <= OrderDate and no EndDate or
    OrderDate <= EndDate; the latest StartDate wins. Lines are first summed
    per (product, order timestamp), so the as-of lookup runs once per product
    and timestamp: an equi-join on the product with the validity range as a
    join condition, then ``max_by`` over the matching periods.
    """
    per_time = fact.groupBy("ProductKey", "OrderDate").agg(
        F.sum("LineTotal").alias("_revenue"),
        F.sum("OrderQty").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"),
    )
    periods = cost_history.select(
        F.col("ProductID").alias("_pid"), "StartDate", "EndDate", "StandardCost"
    )
    valid = (
        (F.col("ProductKey") == F.col("_pid"))
        & (F.col("StartDate") <= F.col("OrderDate"))
        & (F.col("EndDate").isNull() | (F.col("OrderDate") <= F.col("EndDate")))
    )
    costed = (
        per_time.join(periods, valid, "left")
        .groupBy("ProductKey", "OrderDate")
        .agg(
            F.first("_revenue").alias("_revenue"),
            F.first("_qty").alias("_qty"),
            F.first("_lines").alias("_lines"),
            F.max_by("StandardCost", "StartDate").alias("_cost"),
        )
    )
    return costed.groupBy("ProductKey", month_start("OrderDate").alias("month")).agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum(F.col("_qty") * F.col("_cost")).cast("decimal(38,4)").alias("cost"),
        F.sum(F.when(F.col("_cost").isNull(), F.col("_lines")).otherwise(0))
        .cast("bigint")
        .alias("uncosted_lines"),
    )


def customer_cohort_retention(order_header: DataFrame, customer: DataFrame) -> DataFrame:
    """Customers by month of first order and how many order in each later month.

    ``months_since`` counts calendar months from the cohort month; ``active``
    is the number of distinct customers of the cohort ordering in that month.
    """
    orders = order_header.join(customer.select("CustomerID"), "CustomerID", "left_semi")
    active_months = orders.select("CustomerID", month_start("OrderDate").alias("month")).distinct()
    cohorts = active_months.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active_months.join(cohorts, "CustomerID")
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select("cohort", "months_since", "active", "cohort_size")
    )


def top_products_per_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """Products whose line revenue ranks within the top ``k`` of their month.

    The rank is one plus the number of products with strictly higher revenue,
    so ties can give more than ``k`` rows.
    """
    monthly = fact.groupBy(month_start("OrderDate").alias("month"), "ProductKey").agg(
        F.sum("LineTotal").cast(MONEY_SUM).alias("revenue")
    )
    by_month = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return (
        monthly.withColumn("rank", F.rank().over(by_month).cast("int"))
        .where(F.col("rank") <= k)
    )


def year_over_year_product_growth(fact: DataFrame) -> DataFrame:
    """Yearly line revenue per product and its change from the calendar year
    before (null when the product had no lines then or its revenue was 0)."""
    yearly = fact.groupBy("ProductKey", F.year("OrderDate").alias("year")).agg(
        F.sum("LineTotal").cast(MONEY_SUM).alias("revenue")
    )
    previous = yearly.select(
        "ProductKey", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue")
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1,
    )
    return yearly.join(previous, ["ProductKey", "year"], "left").select(
        "ProductKey", "year", "revenue", "prev_revenue", growth.alias("growth")
    )


def order_line_share(order_detail: DataFrame) -> DataFrame:
    """Each line's share of its order's line total (repeated lines included).

    The order totals are aggregated and joined back on the order key rather
    than computed with a window. They are stored first: Spark splits a very
    large order over tasks only if both sides of the join are plain shuffles.
    """
    totals = checkpointed(
        order_detail.groupBy("SalesOrderID").agg(F.sum("LineTotal").alias("order_lines_total"))
    )
    share = F.when(
        F.col("order_lines_total") != 0,
        F.col("LineTotal").cast("double") / F.col("order_lines_total").cast("double"),
    )
    return order_detail.join(totals, "SalesOrderID").select(
        "SalesOrderID", "SalesOrderDetailID", "LineTotal", "order_lines_total", share.alias("share")
    )


def customer_payment_mix(order_header: DataFrame) -> DataFrame:
    """Orders and revenue per month of order, online flag and presence of a
    purchase order number; an empty number counts as present."""
    return order_header.groupBy(
        month_start("OrderDate").alias("month"),
        "OnlineOrderFlag",
        F.col("PurchaseOrderNumber").isNotNull().alias("has_purchase_order"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").cast("decimal(29,4)").alias("revenue"))


def employee_department_tenure(department_history: DataFrame, order_header: DataFrame) -> DataFrame:
    """Days each employee was assigned to each department, first and last day
    included. An open assignment runs to the latest order date of the data.
    Assignments are taken by start date and add only the days after all
    earlier ones, so overlaps count once."""
    today = order_header.agg(F.max(F.to_date("OrderDate"))).scalar()
    dated = department_history.withColumn("last_day", F.coalesce(F.col("EndDate"), today))
    valid = dated.withColumn("last_day", F.when(F.col("last_day") >= F.col("StartDate"), F.col("last_day")))
    earlier = (
        Window.partitionBy("BusinessEntityID", "DepartmentID")
        .orderBy("StartDate", "last_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_new = F.greatest("StartDate", F.date_add(F.max("last_day").over(earlier), 1))
    days = F.greatest(F.lit(0), F.coalesce(F.date_diff("last_day", first_new) + 1, F.lit(0)))
    return valid.withColumn("_days", days).groupBy("BusinessEntityID", "DepartmentID").agg(
        F.max_by("DepartmentName", F.struct("StartDate", "ShiftID")).alias("DepartmentName"),
        F.sum("_days").cast("bigint").alias("days"),
    )


def late_order_revisions(order_header: DataFrame, gap_days: int = 7) -> DataFrame:
    """Orders dated more than ``gap_days`` before the order with the next lower
    SalesOrderID: orders entered late with a back-dated OrderDate.

    Each order's predecessor is found by position in SalesOrderID order (a
    range-partitioned numbering) and an equi-join on position.
    """
    numbered = with_position(
        order_header.select("SalesOrderID", "OrderDate", "ModifiedDate", "RevisionNumber"),
        "SalesOrderID",
        name="_p",
    )
    before = numbered.select(
        (F.col("_p") + 1).alias("_p"), F.col("OrderDate").alias("_prev_date")
    )
    lag = _whole_days(F.col("OrderDate"), F.col("_prev_date"))
    return (
        numbered.join(before, "_p")
        .where(F.col("OrderDate") < F.col("_prev_date") - F.expr(f"INTERVAL {gap_days} DAYS"))
        .select("SalesOrderID", "OrderDate", "ModifiedDate", "RevisionNumber", lag.alias("lag_days"))
    )


def approx_distinct_customers_monthly(order_header: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++ sketch,
    relative standard deviation ``rsd``)."""
    return order_header.groupBy(month_start("OrderDate").alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd).alias("customers")
    )


def approx_order_value_quantiles(order_header: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of order totals per territory
    (rank error at most 1/``accuracy`` of the group size)."""
    q = F.percentile_approx("TotalDue", [0.5, 0.95], accuracy)
    return order_header.groupBy("TerritoryID").agg(q.alias("_q")).select(
        "TerritoryID", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def top_products_by_lines(order_detail: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line count.

    Counts are exact: a grouped count combines each product map-side, so even
    the hottest product costs one row per task before the shuffle, and the
    result is within any error bound the approximate form promises.
    """
    total = order_detail.select(F.count(F.lit(1))).scalar()
    return (
        order_detail.groupBy("ProductID")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= total * F.lit(share))
    )


def shipping_lead_time(order_header: DataFrame) -> DataFrame:
    """Shipped orders, lower-median and maximum days from order to shipment,
    per month of order. Days count calendar dates."""
    shipped = order_header.where(F.col("ShipDate").isNotNull()).select(
        month_start("OrderDate").alias("month"),
        F.datediff(F.to_date("ShipDate"), F.to_date("OrderDate")).alias("lead_days"),
    )
    return shipped.groupBy("month").agg(
        F.count(F.lit(1)).alias("shipped"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead_days)")
        .cast("int")
        .alias("median_days"),
        F.max("lead_days").cast("int").alias("max_days"),
    )


def late_shipments(order_header: DataFrame) -> DataFrame:
    """Orders shipped after their due date ('late') and unshipped orders whose
    due date is before the latest order date in the data ('open')."""
    latest = order_header.select(F.max("OrderDate")).scalar()
    status = (
        F.when(F.col("ShipDate") > F.col("DueDate"), "late")
        .when(F.col("ShipDate").isNull() & (F.col("DueDate") < latest), "open")
    )
    return (
        order_header.select("SalesOrderID", "DueDate", "ShipDate", status.alias("status_text"))
        .where(F.col("status_text").isNotNull())
    )


def customers_without_orders(customer: DataFrame, order_header: DataFrame) -> DataFrame:
    """Accounts that never placed an order (an anti join on CustomerID; null
    customer ids in orders match nothing)."""
    return customer.join(
        order_header.select("CustomerID"), "CustomerID", "left_anti"
    ).select("CustomerID", "AccountNumber", "StoreID")


def customer_value_by_territory(order_header: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders and revenue of each known customer per sales territory of the
    order, each order counted once; a null territory is its own group."""
    orders = order_header.join(customer.select("CustomerID"), "CustomerID", "left_semi")
    return orders.groupBy("CustomerID", "TerritoryID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalDue").cast(MONEY_SUM).alias("revenue"),
    )


def product_subcategory_trends(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Monthly line revenue and quantity per product subcategory, from each
    line's own amount; products without a subcategory name form one group.

    Lines are summed per (product, month) first, so the join to the product
    table sees one row per product and month.
    """
    per_product = fact.groupBy("ProductKey", month_start("OrderDate").alias("month")).agg(
        F.sum("LineTotal").alias("_revenue"), F.sum("OrderQty").alias("_qty")
    )
    names = product.select(F.col("ProductID").alias("ProductKey"), F.col("SubcategoryName").alias("subCategoryName"))
    return per_product.join(names, "ProductKey").groupBy("subCategoryName", "month").agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("_qty").cast("bigint").alias("quantity"),
    )


def order_status_funnel(order_header: DataFrame) -> DataFrame:
    """Orders, revenue and the shipped share per month of order and status.

    ``shipped`` counts orders with a ShipDate; ``shipped_share`` is shipped
    over orders as a double.
    """
    return order_header.groupBy(month_start("OrderDate").alias("month"), "Status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalDue").cast(MONEY_SUM).alias("revenue"),
        F.count("ShipDate").alias("shipped"),
        (F.count("ShipDate") / F.count(F.lit(1))).cast("double").alias("shipped_share"),
    )
