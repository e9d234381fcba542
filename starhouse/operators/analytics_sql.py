"""DuckDB SQL stating what the analytics jobs return, over the source tables
registered as views under their names. Approximate jobs have no statement."""

from starhouse.operators.star_sql import with_star

_MONTH = "CAST(date_trunc('month', OrderDate) AS DATE)"

SALES_ROLLUP_TERRITORY_MONTH_SQL = f"""
SELECT CASE GROUPING(TerritoryID, month) WHEN 0 THEN 'territory_month' WHEN 1 THEN 'territory'
            WHEN 2 THEN 'month' ELSE 'all' END AS level,
       TerritoryID, month, COUNT(*) AS orders, CAST(SUM(TotalDue) AS DECIMAL(29,4)) AS revenue
FROM (SELECT TerritoryID, {_MONTH} AS month, TotalDue FROM order_header)
GROUP BY CUBE (TerritoryID, month)
HAVING COUNT(*) > 0
"""

SALESPERSON_MONTHLY_RANK_SQL = f"""
SELECT SalesPersonID, month, revenue, orders,
       CAST(DENSE_RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank_in_month
FROM (SELECT SalesPersonID, {_MONTH} AS month, CAST(SUM(TotalDue) AS DECIMAL(29,4)) AS revenue,
             COUNT(*) AS orders
      FROM order_header WHERE SalesPersonID IN (SELECT BusinessEntityID FROM employee)
      GROUP BY 1, 2)
"""

CUSTOMER_RFM_SEGMENTS_SQL = """
WITH o AS (SELECT * FROM order_header WHERE CustomerID IN (SELECT CustomerID FROM sales_customer)),
c AS (SELECT CustomerID, MAX(OrderDate) AS last, COUNT(*) AS frequency,
             CAST(SUM(TotalDue) AS DECIMAL(29,4)) AS monetary FROM o GROUP BY CustomerID),
r AS (SELECT CustomerID, CAST(date_sub('day', last, (SELECT MAX(last) FROM c)) AS INTEGER) AS recency_days,
             frequency, monetary FROM c)
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, CustomerID ASC) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency ASC, CustomerID ASC) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary ASC, CustomerID ASC) AS INTEGER) AS m_score
FROM r
"""

PRODUCT_MARGIN_ASOF_COST_SQL = with_star(f"""
, lines AS (
  SELECT f.ProductKey, f.OrderDate, f.LineTotal, f.OrderQty,
         (SELECT max_by(h.StandardCost, h.StartDate) FROM product_cost_history h
          WHERE h.ProductID = f.ProductKey AND h.StartDate <= f.OrderDate
            AND (h.EndDate IS NULL OR f.OrderDate <= h.EndDate)) AS unit_cost
  FROM fact_sales f)
SELECT ProductKey, {_MONTH} AS month, CAST(SUM(LineTotal) AS DECIMAL(29,4)) AS revenue,
       CAST(SUM(OrderQty * unit_cost) AS DECIMAL(38,4)) AS cost,
       COUNT(*) FILTER (WHERE unit_cost IS NULL) AS uncosted_lines
FROM lines GROUP BY 1, 2
""")

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH am AS (SELECT DISTINCT CustomerID, {_MONTH} AS month FROM order_header
            WHERE CustomerID IN (SELECT CustomerID FROM sales_customer)),
co AS (SELECT CustomerID, MIN(month) AS cohort FROM am GROUP BY CustomerID),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM co GROUP BY cohort)
SELECT co.cohort, CAST(date_diff('month', co.cohort, am.month) AS INTEGER) AS months_since,
       COUNT(*) AS active, sz.cohort_size
FROM am JOIN co USING (CustomerID) JOIN sz USING (cohort)
GROUP BY co.cohort, months_since, sz.cohort_size
"""

TOP_PRODUCTS_PER_MONTH_SQL = with_star(f"""
, m AS (SELECT {_MONTH} AS month, ProductKey, CAST(SUM(LineTotal) AS DECIMAL(29,4)) AS revenue
        FROM fact_sales GROUP BY 1, 2)
SELECT * FROM (
  SELECT month, ProductKey, revenue,
         CAST(RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM m)
WHERE rank <= 5
""")

YEAR_OVER_YEAR_PRODUCT_GROWTH_SQL = with_star("""
, y AS (SELECT ProductKey, CAST(year(OrderDate) AS INTEGER) AS year,
               CAST(SUM(LineTotal) AS DECIMAL(29,4)) AS revenue FROM fact_sales GROUP BY 1, 2)
SELECT a.ProductKey, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.ProductKey = b.ProductKey AND b.year = a.year - 1
""")

ORDER_LINE_SHARE_SQL = """
SELECT d.SalesOrderID, d.SalesOrderDetailID, d.LineTotal, CAST(t.s AS DECIMAL(29,4)) AS order_lines_total,
       CASE WHEN t.s <> 0 THEN CAST(d.LineTotal AS DOUBLE) / CAST(t.s AS DOUBLE) END AS share
FROM order_detail d
JOIN (SELECT SalesOrderID, SUM(LineTotal) AS s FROM order_detail GROUP BY 1) t USING (SalesOrderID)
"""

LATE_ORDER_REVISIONS_SQL = """
SELECT SalesOrderID, OrderDate, ModifiedDate, RevisionNumber,
       CAST(date_sub('day', OrderDate, prev) AS INTEGER) AS lag_days
FROM (SELECT *, LAG(OrderDate) OVER (ORDER BY SalesOrderID) AS prev FROM order_header)
WHERE OrderDate < prev - INTERVAL 7 DAY
"""

SHIPPING_LEAD_TIME_SQL = f"""
SELECT month, COUNT(*) AS shipped, CAST(quantile_disc(lead, 0.5) AS INTEGER) AS median_days,
       CAST(MAX(lead) AS INTEGER) AS max_days
FROM (SELECT {_MONTH} AS month,
             date_diff('day', CAST(OrderDate AS DATE), CAST(ShipDate AS DATE)) AS lead
      FROM order_header WHERE ShipDate IS NOT NULL)
GROUP BY month
"""

LATE_SHIPMENTS_SQL = """
SELECT SalesOrderID, DueDate, ShipDate,
       CASE WHEN ShipDate > DueDate THEN 'late' ELSE 'open' END AS status_text
FROM order_header
WHERE ShipDate > DueDate
   OR (ShipDate IS NULL AND DueDate < (SELECT MAX(OrderDate) FROM order_header))
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT CustomerID, AccountNumber, StoreID FROM sales_customer c
WHERE NOT EXISTS (SELECT 1 FROM order_header o WHERE o.CustomerID = c.CustomerID)
"""

EMPLOYEE_ORG_DEPTH_SQL = """
SELECT OrganizationLevel, COUNT(*) AS employees FROM employee WHERE CurrentFlag GROUP BY OrganizationLevel
"""

# Brute-force pair counting, fine for a check over small extracts.
PRODUCT_PAIR_AFFINITY_SQL = """
WITH op AS (SELECT DISTINCT SalesOrderID, ProductID FROM order_detail
            WHERE ProductID IN (SELECT ProductID FROM product)),
single AS (SELECT ProductID, COUNT(*) AS n FROM op GROUP BY ProductID),
pairs AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, COUNT(*) AS orders
          FROM op a JOIN op b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
          GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.orders, CAST(p.orders AS DOUBLE) / s.n AS confidence_ab
FROM pairs p JOIN single s ON p.product_a = s.ProductID
"""

CUSTOMER_VALUE_BY_TERRITORY_SQL = """
SELECT CustomerID, TerritoryID, COUNT(*) AS orders, CAST(SUM(TotalDue) AS DECIMAL(29,4)) AS revenue
FROM order_header WHERE CustomerID IN (SELECT CustomerID FROM sales_customer)
GROUP BY CustomerID, TerritoryID
"""

PRODUCT_SUBCATEGORY_TRENDS_SQL = with_star(f"""
SELECT p.SubcategoryName AS subCategoryName, {_MONTH} AS month,
       CAST(SUM(f.LineTotal) AS DECIMAL(29,4)) AS revenue, CAST(SUM(f.OrderQty) AS BIGINT) AS quantity
FROM fact_sales f JOIN product p ON f.ProductKey = p.ProductID
GROUP BY 1, 2
""")

ORDER_STATUS_FUNNEL_SQL = f"""
SELECT {_MONTH} AS month, Status, COUNT(*) AS orders, CAST(SUM(TotalDue) AS DECIMAL(29,4)) AS revenue,
       COUNT(ShipDate) AS shipped, CAST(COUNT(ShipDate) AS DOUBLE) / COUNT(*) AS shipped_share
FROM order_header GROUP BY 1, 2
"""


def _answer(element: str, kind: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(survey, '<{element}>([^<]*)</{element}>', 1), '') AS {kind})"


CUSTOMER_SURVEY_PROFILE_SQL = f"""
WITH surveys AS (
  SELECT BusinessEntityID, regexp_extract(MIN(Demographics), '^\\s*<survey[\\s>].*?</survey>', 0, 's') AS survey
  FROM person GROUP BY BusinessEntityID),
totals AS (SELECT CustomerID, COUNT(*) AS orders, SUM(TotalDue) AS revenue FROM order_header GROUP BY CustomerID)
SELECT c.CustomerID, {_answer("ytd", "DECIMAL(19,4)")} AS survey_ytd, {_answer("firstPurchase", "DATE")} AS first_purchase,
       {_answer("income", "INTEGER")} AS income, {_answer("children", "INTEGER")} AS children,
       {_answer("education", "VARCHAR")} AS education, {_answer("occupation", "VARCHAR")} AS occupation,
       {_answer("homeOwner", "BOOLEAN")} AS home_owner, {_answer("cars", "INTEGER")} AS cars,
       COALESCE(orders, 0) AS orders, COALESCE(revenue, 0) AS revenue
FROM sales_customer c LEFT JOIN surveys s ON c.PersonID = s.BusinessEntityID
LEFT JOIN totals t ON c.CustomerID = t.CustomerID
"""

REORDER_WAITING_TIME_SQL = """
WITH o AS (
  SELECT CustomerID, OnlineOrderFlag, CAST(OrderDate AS DATE) AS d,
         LEAD(CAST(OrderDate AS DATE)) OVER (PARTITION BY CustomerID ORDER BY OrderDate, SalesOrderID) AS following
  FROM order_header),
w AS (
  SELECT OnlineOrderFlag, following IS NOT NULL AS ended,
         date_diff('day', d, COALESCE(following, (SELECT MAX(d) FROM o))) AS days
  FROM o),
n AS (SELECT OnlineOrderFlag, days, COUNT(*) AS waits, COUNT(*) FILTER (WHERE ended) AS reordered FROM w GROUP BY ALL),
r AS (
  SELECT *, SUM(waits) OVER (PARTITION BY OnlineOrderFlag ORDER BY days DESC) AS at_risk FROM n)
SELECT OnlineOrderFlag, CAST(days AS INT) AS days, CAST(at_risk AS BIGINT) AS at_risk, reordered,
       PRODUCT(1 - reordered / at_risk) OVER (PARTITION BY OnlineOrderFlag ORDER BY days) AS still_waiting
FROM r WHERE reordered > 0
"""
