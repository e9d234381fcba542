"""DuckDB SQL stating what the streaming jobs return once every available
file is processed: the same totals and rows as over the whole tables."""

STREAMING_DAILY_REVENUE_SQL = """
SELECT CAST(OrderDate AS DATE) AS order_day, COUNT(*) AS orders,
       CAST(SUM(TotalDue) AS DECIMAL(29,4)) AS revenue
FROM order_header GROUP BY 1
"""

STREAMING_FACT_APPEND_SQL = """
SELECT d.SalesOrderID, d.ProductID AS ProductKey, h.CustomerID AS CustomerKey, d.LineTotal, h.TotalDue
FROM order_detail d JOIN order_header h ON d.SalesOrderID = h.SalesOrderID
WHERE d.ProductID IN (SELECT ProductID FROM product)
  AND h.CustomerID IN (SELECT CustomerID FROM sales_customer)
"""
