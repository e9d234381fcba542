"""DuckDB SQL stating what the data quality jobs return, over the source
tables registered as views under their names."""

from starhouse.operators.star import FACT_COLUMNS
from starhouse.operators.star_sql import with_star


def _per_column(measure: str, name: str) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST({measure.format(c=c)} AS {'BOOLEAN' if name == 'has_nulls' else 'BIGINT'}) AS {name} FROM fact_sales"
        for c in FACT_COLUMNS
    ]
    return with_star("\nUNION ALL\n".join(parts))


NULL_COUNTS_SQL = _per_column("COUNT(*) - COUNT({c})", "null_count")
NON_NULL_COUNTS_SQL = _per_column("COUNT({c})", "non_null_count")
NULL_FLAGS_SQL = _per_column("COUNT(*) > COUNT({c})", "has_nulls")

DUPLICATE_KEYS_SQL = """
SELECT SalesOrderDetailID, COUNT(*) AS row_count FROM order_detail
GROUP BY SalesOrderDetailID HAVING COUNT(*) > 1
"""

KEY_CARDINALITY_SQL = with_star("""
SELECT COUNT(DISTINCT CustomerKey) AS customers, COUNT(DISTINCT ProductKey) AS products,
       COUNT(DISTINCT EmployeeKey) AS employees, COUNT(DISTINCT SalesOrderID) AS orders,
       COUNT(*) AS line_rows
FROM fact_sales
""")


def _coverage(name: str, fact_key: str, dim: str, dim_key: str) -> str:
    return f"""
SELECT '{name}' AS dimension, COUNT(*) AS fact_keys,
       COUNT(*) FILTER (WHERE NOT known) AS missing_keys,
       CAST(COALESCE(SUM(n) FILTER (WHERE NOT known), 0) AS BIGINT) AS missing_rows
FROM (SELECT k, COUNT(*) AS n, EXISTS (SELECT 1 FROM {dim} d WHERE d.{dim_key} = k) AS known
      FROM (SELECT {fact_key} AS k FROM fact_sales WHERE {fact_key} IS NOT NULL) GROUP BY k)
"""


FACT_KEY_COVERAGE_SQL = with_star(
    "\nUNION ALL\n".join(
        [
            _coverage("customer", "CustomerKey", "dim_customer", "CustomerID"),
            _coverage("employee", "EmployeeKey", "dim_employee", "EmployeeID"),
            _coverage("product", "ProductKey", "dim_product", "ProductID"),
            _coverage("date", "OrderDate", "dim_date", "DateKey"),
        ]
    )
)

REVENUE_RECONCILIATION_SQL = with_star("""
SELECT CAST(f AS DECIMAL(38,4)) AS fact_total, CAST(c AS DECIMAL(38,4)) AS clv_total,
       CAST(t AS DECIMAL(38,4)) AS trend_total, COALESCE(c = f, c IS NULL AND f IS NULL) AS balanced
FROM (SELECT
  (SELECT SUM(TotalDue) FROM clean_fact) AS f,
  (SELECT SUM(r) FROM (SELECT CustomerKey, SUM(TotalDue) AS r FROM clean_fact GROUP BY CustomerKey)) AS c,
  (SELECT SUM(x.TotalDue) FROM clean_fact x JOIN dim_product p ON x.ProductKey = p.ProductID
     JOIN dim_date d ON x.OrderDate = d.DateKey) AS t)
""")

CUSTOMER_LAST_ORDER_SQL = with_star("""
SELECT CustomerKey, MIN(OrderDate) AS FirstOrderDate, MAX(OrderDate) AS LastOrderDate,
       COUNT(DISTINCT SalesOrderID) AS orders
FROM fact_sales GROUP BY CustomerKey
""")

FACT_REJECTED_LINES_SQL = """
SELECT * FROM (
  SELECT d.SalesOrderID, d.SalesOrderDetailID, d.ProductID, h.CustomerID,
         CASE WHEN h.SalesOrderID IS NULL THEN 'no_order'
              WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.ProductID = d.ProductID) THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM sales_customer c WHERE c.CustomerID = h.CustomerID)
                THEN 'unknown_customer' END AS reason
  FROM order_detail d LEFT JOIN order_header h ON d.SalesOrderID = h.SalesOrderID)
WHERE reason IS NOT NULL
"""

ORDER_DETAIL_DEDUP_SQL = """
SELECT SalesOrderDetailID, any_value(SalesOrderID) AS SalesOrderID, any_value(ProductID) AS ProductID,
       any_value(OrderQty) AS OrderQty, any_value(LineTotal) AS LineTotal, COUNT(*) AS copies
FROM order_detail GROUP BY SalesOrderDetailID
"""

CUSTOMER_REJECTED_ACCOUNTS_SQL = """
SELECT * FROM (
  SELECT c.CustomerID, c.PersonID, c.AccountNumber,
         CASE WHEN c.PersonID IS NULL THEN 'no_person'
              WHEN NOT EXISTS (SELECT 1 FROM person p WHERE p.BusinessEntityID = c.PersonID) THEN 'unknown_person'
              WHEN NOT EXISTS (SELECT 1 FROM entity_address ea WHERE ea.BusinessEntityID = c.PersonID) THEN 'no_address'
              WHEN NOT EXISTS (SELECT 1 FROM entity_address ea JOIN postal_address a ON ea.AddressID = a.AddressID
                               WHERE ea.BusinessEntityID = c.PersonID) THEN 'unknown_address'
              WHEN NOT EXISTS (SELECT 1 FROM entity_address ea JOIN postal_address a ON ea.AddressID = a.AddressID
                               JOIN state_province s ON a.StateProvinceID = s.StateProvinceID
                               WHERE ea.BusinessEntityID = c.PersonID) THEN 'unknown_state'
         END AS reason
  FROM sales_customer c)
WHERE reason IS NOT NULL
"""


_REFERENCES = (
    ("sales_customer", "PersonID", "person", "BusinessEntityID"),
    ("entity_address", "BusinessEntityID", "person", "BusinessEntityID"),
    ("employee", "BusinessEntityID", "person", "BusinessEntityID"),
    ("entity_address", "AddressID", "postal_address", "AddressID"),
    ("postal_address", "StateProvinceID", "state_province", "StateProvinceID"),
    ("department_history", "BusinessEntityID", "employee", "BusinessEntityID"),
    ("order_header", "SalesPersonID", "employee", "BusinessEntityID"),
    ("product_cost_history", "ProductID", "product", "ProductID"),
    ("order_detail", "ProductID", "product", "ProductID"),
    ("order_header", "CustomerID", "sales_customer", "CustomerID"),
    ("order_detail", "SalesOrderID", "order_header", "SalesOrderID"),
)

SOURCE_QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{table}.{column}' AS rule, COUNT({column}) AS checked_rows,
       COUNT({column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS failed_rows
FROM {table}"""
        for table, column, parent, key in _REFERENCES
    ]
    + ["""SELECT 'order_header.TotalDue', COUNT(TotalDue),
       COUNT(TotalDue) FILTER (WHERE TotalDue IS DISTINCT FROM SubTotal + TaxAmt + Freight) FROM order_header""",
       """SELECT 'order_header.SubTotal', COUNT(SubTotal), COUNT(SubTotal) FILTER (WHERE SubTotal <> COALESCE(total, 0))
FROM order_header LEFT JOIN (
  SELECT SalesOrderID AS id, SUM(LineTotal) AS total
  FROM (SELECT SalesOrderID, SalesOrderDetailID, ANY_VALUE(LineTotal) AS LineTotal FROM order_detail GROUP BY ALL)
  GROUP BY SalesOrderID) ON id = SalesOrderID"""]
)
