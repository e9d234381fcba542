"""DuckDB SQL stating the row counts the loads and refreshes report, and the
rows the storage round trips return, over the source tables registered as
views under their names."""

from starhouse.operators import marts_sql
from starhouse.operators.star_sql import with_star

SOURCE_TABLE_NAMES = (
    "sales_customer", "person", "postal_address", "entity_address", "state_province",
    "employee", "department_history", "product", "product_cost_history",
    "product_description", "order_header", "order_detail",
)

SOURCE_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'source' AS layer, '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in SOURCE_TABLE_NAMES
)

_BRONZE_COUNTS = {
    "customer": "SELECT COUNT(*) FROM sales_customer",
    "current_department": "SELECT COUNT(*) FROM department_history WHERE EndDate IS NULL",
    "person": "SELECT COUNT(*) FROM person",
    "address": "SELECT COUNT(*) FROM postal_address",
    "entity_address": "SELECT COUNT(*) FROM entity_address",
    "state": "SELECT COUNT(*) FROM state_province",
    "employee": "SELECT COUNT(*) FROM employee",
    "product": "SELECT COUNT(*) FROM product",
    "current_cost": "SELECT COUNT(*) FROM product_cost_history WHERE EndDate IS NULL",
    "english_description": "SELECT COUNT(*) FROM product_description WHERE rtrim(CultureID) = 'en'",
    "order_header": "SELECT COUNT(*) FROM order_header",
    "order_detail": "SELECT COUNT(*) FROM order_detail",
    "datetable": "SELECT COUNT(DISTINCT OrderDate) FROM order_header",
}

_SILVER_COUNTS = {
    "dimcustomer": "SELECT COUNT(*) FROM dim_customer",
    "dimemployee": "SELECT COUNT(*) FROM dim_employee",
    "dimproduct": "SELECT COUNT(*) FROM dim_product",
    "dimdate": "SELECT COUNT(*) FROM dim_date",
    "factsales": "SELECT COUNT(*) FROM fact_sales",
}


def _gold_star_counts(employee: str, product: str, fact: str) -> dict[str, str]:
    return {
        "dimcustomer": "SELECT COUNT(*) FROM clean_customer",
        "dimemployee": f"SELECT COUNT(*) FROM {employee}",
        "dimproduct": f"SELECT COUNT(*) FROM {product}",
        "dimdate": "SELECT COUNT(*) FROM dim_date",
        "factsales": f"SELECT COUNT(*) FROM {fact}",
    }


def _mart_counts(suffix: str) -> dict[str, str]:
    def count(sql: str) -> str:
        return f"SELECT COUNT(*) FROM ({sql})"

    m = marts_sql
    if suffix:
        return {
            "customer_churn90": count(m.CUSTOMER_CHURN_REP_SQL),
            "customer_lifetime_value": count(m.CUSTOMER_LIFETIME_VALUE_REP_SQL),
            "employee_sales_performance": count(m.EMPLOYEE_SALES_PERFORMANCE_REP_SQL),
            "product_trends": count(m.PRODUCT_TRENDS_REP_SQL),
            "profit": count(m.PROFIT_REP_SQL),
        }
    return {
        "customer_churn90": count(m.CUSTOMER_CHURN_SQL),
        "customer_lifetime_value": count(m.CUSTOMER_LIFETIME_VALUE_SQL),
        "employee_sales_performance": count(m.EMPLOYEE_SALES_PERFORMANCE_SQL),
        "product_trends": count(m.PRODUCT_TRENDS_SQL),
        "profit": count(m.PROFIT_SQL),
    }


def _counts(layer: str, counts: dict[str, str]) -> list[str]:
    return [
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(({sql}) AS BIGINT) AS row_count"
        for name, sql in counts.items()
    ]


def _union(parts: list[str]) -> str:
    return with_star("SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ")")


BRONZE_STAGE_LOAD_SQL = _union(_counts("bronze", _BRONZE_COUNTS))
SILVER_STAR_LOAD_SQL = _union(_counts("silver", _SILVER_COUNTS))
GOLD_STAR_CLEANSE_LOAD_SQL = _union(
    _counts("gold", _gold_star_counts("clean_employee", "dim_product", "clean_fact"))
)
GOLD_MARTS_LOAD_SQL = _union(_counts("gold", _mart_counts("")))

ALL_SALES_REFRESH_SQL = _union(
    _counts("bronze", _BRONZE_COUNTS)
    + _counts("silver", _SILVER_COUNTS)
    + _counts("gold", _gold_star_counts("clean_employee", "dim_product", "clean_fact"))
    + _counts("gold", _mart_counts(""))
)

REP_SALES_REFRESH_SQL = _union(
    _counts("bronze", _BRONZE_COUNTS)
    + _counts("silver", _SILVER_COUNTS)
    + _counts("gold", _gold_star_counts("clean_employee_rep", "clean_product_rep", "clean_fact_rep"))
    + _counts("gold", _mart_counts("_rep"))
)

LAYER_ROW_COUNTS_SQL = _union(
    _counts("gold", _gold_star_counts("clean_employee", "dim_product", "clean_fact"))
    + _counts("gold", _mart_counts(""))
)

LAYER_TEXT_EXPORT_SQL = with_star(
    "SELECT CustomerID, CustomerName, AddressLine2, SpatialLocation, StateProvinceCode FROM dim_customer"
)

FACT_SALES_BY_YEAR_WRITE_SQL = with_star(
    "SELECT SalesOrderID, SalesOrderNumber, ProductKey, OrderDate, LineTotal, "
    "CAST(year(OrderDate) AS INTEGER) AS OrderYear FROM fact_sales"
)
