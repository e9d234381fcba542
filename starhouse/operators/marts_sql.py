"""DuckDB SQL stating what the business marts return.

DuckDB divides decimals in floating point, so the statements round exactly
with integer arithmetic on amounts in units of 0.0001: a mean of ``u`` units
over ``n`` rows, rounded half up, is ``sign(u) * ((2|u| + n) // 2n)``.
"""

from starhouse.operators.star_sql import with_star


def _half_up(units: str, count: str) -> str:
    """Integer ``units / count`` rounded half up (away from zero at .5)."""
    return f"(sign({units}) * ((2 * abs({units}) + {count}) // (2 * {count})))"


def _decimal_10_4(units: str) -> str:
    """Units of 0.0001 as decimal(10,4); null when the value does not fit."""
    return (
        f"CASE WHEN abs({units}) < 10000000000 THEN CAST(CAST({units} AS DECIMAL(18,0)) "
        f"* CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END"
    )


def _units(amount: str) -> str:
    return f"CAST({amount} * 10000 AS HUGEINT)"


def _clv(fact: str, grain: str) -> str:
    if grain == "line":
        agg = f"""SELECT CustomerKey, SUM(TotalDue) AS rev, COUNT(DISTINCT SalesOrderID) AS n
                  FROM {fact} GROUP BY CustomerKey"""
    else:
        agg = f"""SELECT CustomerKey, SUM(t) AS rev, COUNT(*) AS n FROM (
                    SELECT CustomerKey, SalesOrderID, MAX(TotalDue) AS t FROM {fact}
                    GROUP BY CustomerKey, SalesOrderID) GROUP BY CustomerKey"""
    q = _half_up(_units("rev"), "n")
    return with_star(f"""
SELECT CustomerKey, CAST(rev AS DECIMAL(29,4)) AS TotalRevenue, CAST(n AS BIGINT) AS NumberOfOrders,
       {_decimal_10_4(q)} AS CLV
FROM ({agg})
""")


CUSTOMER_LIFETIME_VALUE_SQL = _clv("clean_fact", "line")
CUSTOMER_LIFETIME_VALUE_REP_SQL = _clv("clean_fact_rep", "line")
CUSTOMER_LIFETIME_VALUE_ORDER_GRAIN_SQL = _clv("clean_fact", "order")


def _churn_sql(fact: str) -> str:
    body = f"""
SELECT DISTINCT d.CustomerID, d.CustomerName, l.LastPurchaseDate
FROM clean_customer d
JOIN (SELECT CustomerKey, MAX(OrderDate) AS LastPurchaseDate FROM {fact} GROUP BY CustomerKey) l
  ON d.CustomerID = l.CustomerKey
WHERE l.LastPurchaseDate <= (SELECT CAST(CAST(MAX(OrderDate) AS DATE) - 90 AS TIMESTAMP) FROM {fact})
   OR l.LastPurchaseDate IS NULL
"""
    return with_star(body)


CUSTOMER_CHURN_SQL = _churn_sql("clean_fact")
CUSTOMER_CHURN_REP_SQL = _churn_sql("clean_fact_rep")


def _performance(fact: str, employees: str, grain: str) -> str:
    if grain == "line":
        rows = f"""SELECT e.EmployeeID, e.EmployeeName, f.SalesOrderID, f.TotalDue
                   FROM {fact} f JOIN {employees} e ON f.EmployeeKey = e.EmployeeID"""
        u = _units("s")
        mean8 = _half_up(f"({u} * 10000)", "n")
        mean = _half_up(mean8, "10000")
    else:
        rows = f"""SELECT e.EmployeeID, e.EmployeeName, f.SalesOrderID, f.TotalDue
                   FROM (SELECT EmployeeKey, SalesOrderID, MAX(TotalDue) AS TotalDue FROM {fact}
                         WHERE EmployeeKey IS NOT NULL GROUP BY EmployeeKey, SalesOrderID) f
                   JOIN {employees} e ON f.EmployeeKey = e.EmployeeID"""
        mean = _half_up(_units("s"), "n")
    return with_star(f"""
SELECT EmployeeID, EmployeeName, CAST(s AS DECIMAL(29,4)) AS TotalSales,
       {_decimal_10_4(mean)} AS AvgOrderValue, CAST(o AS BIGINT) AS TotalOrders
FROM (SELECT EmployeeID, EmployeeName, SUM(TotalDue) AS s, COUNT(*) AS n,
             COUNT(DISTINCT SalesOrderID) AS o
      FROM ({rows}) GROUP BY EmployeeID, EmployeeName)
""")


EMPLOYEE_SALES_PERFORMANCE_SQL = _performance("clean_fact", "clean_employee", "line")
EMPLOYEE_SALES_PERFORMANCE_REP_SQL = _performance("clean_fact_rep", "clean_employee_rep", "line")
EMPLOYEE_SALES_PERFORMANCE_ORDER_GRAIN_SQL = _performance("clean_fact", "clean_employee", "order")


def _trends(fact: str, products: str, amount: str) -> str:
    return with_star(f"""
SELECT p.ProductID, p.productName, d.Year, d.Month, CAST(SUM(f.{amount}) AS DECIMAL(29,4)) AS MonthlySales
FROM {fact} f
JOIN {products} p ON f.ProductKey = p.ProductID
JOIN dim_date d ON f.OrderDate = d.DateKey
GROUP BY p.ProductID, p.productName, d.Year, d.Month
ORDER BY p.ProductID, d.Year, d.Month
""")


PRODUCT_TRENDS_SQL = _trends("clean_fact", "dim_product", "TotalDue")
PRODUCT_TRENDS_REP_SQL = _trends("clean_fact_rep", "clean_product_rep", "TotalDue")
PRODUCT_TRENDS_LINE_AMOUNT_SQL = _trends("clean_fact", "dim_product", "LineTotal")

PRODUCT_TRENDS_GAP_FILLED_SQL = with_star("""
, trends AS (
  SELECT p.ProductID, p.productName, d.Year, d.Month, CAST(SUM(f.TotalDue) AS DECIMAL(29,4)) AS MonthlySales
  FROM clean_fact f JOIN dim_product p ON f.ProductKey = p.ProductID
  JOIN dim_date d ON f.OrderDate = d.DateKey
  GROUP BY p.ProductID, p.productName, d.Year, d.Month),
spans AS (
  SELECT ProductID, productName,
         MIN(make_date(CAST(Year AS INTEGER), CAST(Month AS INTEGER), 1)) AS first_month,
         MAX(make_date(CAST(Year AS INTEGER), CAST(Month AS INTEGER), 1)) AS last_month
  FROM trends GROUP BY ProductID, productName),
calendar AS (
  SELECT ProductID, productName, strftime(m, '%Y') AS Year, strftime(m, '%m') AS Month
  FROM (SELECT ProductID, productName,
               unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS m FROM spans))
SELECT c.ProductID, c.productName, c.Year, c.Month,
       COALESCE(t.MonthlySales, CAST(0 AS DECIMAL(29,4))) AS MonthlySales
FROM calendar c LEFT JOIN trends t
  ON c.ProductID = t.ProductID AND c.productName = t.productName AND c.Year = t.Year AND c.Month = t.Month
ORDER BY c.ProductID, c.Year, c.Month
""")

PROFIT_SQL = with_star(
    "SELECT *, CAST(SubTotal - TaxAmt - Freight AS DECIMAL(21,4)) AS Profit FROM clean_fact"
)
PROFIT_REP_SQL = with_star(
    "SELECT *, CAST(SubTotal - TaxAmt - Freight AS DECIMAL(21,4)) AS Profit FROM clean_fact_rep"
)

TOP_CUSTOMERS_BY_CLV_SQL = (
    "SELECT * FROM (" + CUSTOMER_LIFETIME_VALUE_SQL + ") "
    "ORDER BY CLV DESC NULLS LAST, CustomerKey ASC LIMIT 20"
)

TOP_EMPLOYEES_BY_ORDERS_SQL = (
    "SELECT * FROM (" + EMPLOYEE_SALES_PERFORMANCE_SQL + ") "
    "ORDER BY TotalOrders DESC, EmployeeID ASC, EmployeeName ASC LIMIT 20"
)
