"""DuckDB SQL stating what the staging, star and cleansing jobs return.

The statements run over the source tables registered as views under their
table names. They serve as independent checks of the Spark jobs. Shared
common table expressions are composed into each statement so that every
statement stands alone.
"""

FACT_SALES_SELECT = """
SELECT d.SalesOrderID, h.CustomerID AS CustomerKey, h.SalesPersonID AS EmployeeKey,
       d.ProductID AS ProductKey, h.RevisionNumber, d.OrderQty, d.UnitPrice,
       d.UnitPriceDiscount, h.SubTotal, h.TaxAmt, h.Freight, h.TotalDue, h.OrderDate,
       h.DueDate, h.ShipDate, h.Status, h.OnlineOrderFlag, h.SalesOrderNumber,
       h.PurchaseOrderNumber, h.AccountNumber, h.CreditCardApprovalCode, h.Comment,
       d.CarrierTrackingNumber, d.LineTotal
FROM order_detail d
JOIN order_header h ON d.SalesOrderID = h.SalesOrderID
WHERE d.ProductID IN (SELECT ProductID FROM product)
  AND h.CustomerID IN (SELECT CustomerID FROM sales_customer)
"""

DIM_CUSTOMER_SELECT = """
SELECT c.CustomerID, concat_ws(' ', p.FirstName, p.LastName) AS CustomerName,
       c.AccountNumber, p.PersonType, p.NameStyle, p.Title, p.Suffix, p.EmailPromotion,
       p.AdditionalContactInfo, p.Demographics, a.AddressLine1, a.AddressLine2, a.City,
       a.PostalCode, a.SpatialLocation, s.StateProvinceCode, s.CountryRegionCode,
       s.IsOnlyStateProvinceFlag, s.Name AS stateName
FROM sales_customer c
JOIN person p ON c.PersonID = p.BusinessEntityID
JOIN entity_address ea ON p.BusinessEntityID = ea.BusinessEntityID
JOIN postal_address a ON ea.AddressID = a.AddressID
JOIN state_province s ON a.StateProvinceID = s.StateProvinceID
"""

DIM_EMPLOYEE_SELECT = """
SELECT e.BusinessEntityID AS EmployeeID, concat_ws(' ', p.FirstName, p.LastName) AS EmployeeName,
       e.NationalIDNumber, e.LoginID, e.OrganizationNode, e.OrganizationLevel, e.JobTitle,
       e.BirthDate, e.MaritalStatus, e.Gender, e.HireDate, e.SalariedFlag, e.VacationHours,
       e.SickLeaveHours, e.CurrentFlag, dh.GroupName, p.PersonType, p.NameStyle, p.Title,
       p.Suffix, p.EmailPromotion, p.AdditionalContactInfo, p.Demographics, a.AddressLine1,
       a.AddressLine2, a.City, a.PostalCode, a.SpatialLocation, s.StateProvinceCode,
       s.CountryRegionCode, s.IsOnlyStateProvinceFlag, s.Name AS stateName
FROM employee e
JOIN department_history dh ON e.BusinessEntityID = dh.BusinessEntityID AND dh.EndDate IS NULL
JOIN person p ON e.BusinessEntityID = p.BusinessEntityID
JOIN entity_address ea ON e.BusinessEntityID = ea.BusinessEntityID
JOIN postal_address a ON ea.AddressID = a.AddressID
JOIN state_province s ON a.StateProvinceID = s.StateProvinceID
"""

DIM_PRODUCT_SELECT = """
SELECT p.ProductID, p.Name AS productName, p.ProductNumber, p.MakeFlag, p.FinishedGoodsFlag,
       p.Color, p.SafetyStockLevel, p.ReorderPoint, p.StandardCost, p.ListPrice, p.Size,
       p.SizeUnitMeasureCode, p.WeightUnitMeasureCode, p.Weight, p.DaysToManufacture,
       p.ProductLine, p.Class, p.Style, p.SellStartDate, p.SellEndDate, p.DiscontinuedDate,
       p.SubcategoryName AS subCategoryName, t.Description
FROM product p
LEFT JOIN (SELECT ProductID FROM product_cost_history WHERE EndDate IS NULL) c
  ON p.ProductID = c.ProductID
LEFT JOIN (SELECT ProductModelID, Description FROM product_description
           WHERE rtrim(CultureID) = 'en') t
  ON p.ProductModelID = t.ProductModelID
"""

DIM_DATE_SELECT = """
SELECT DateKey, strftime(DateKey, '%Y-%m-%d') AS Date, strftime(DateKey, '%Y') AS Year,
       strftime(DateKey, '%m') AS Month, strftime(DateKey, '%d') AS Day,
       CAST(quarter(DateKey) AS INTEGER) AS Quarter
FROM (SELECT DISTINCT OrderDate AS DateKey FROM order_header WHERE OrderDate IS NOT NULL)
"""

CLEAN_CUSTOMER_SELECT = """
SELECT * EXCLUDE (AddressLine1, AddressLine2, AdditionalContactInfo, Suffix, Title),
       [AddressLine1, AddressLine2] AS Address
FROM dim_customer
"""

CLEAN_EMPLOYEE_SELECT = """
SELECT * EXCLUDE (AdditionalContactInfo, Suffix, Title)
FROM dim_employee
WHERE OrganizationNode IS NOT NULL AND OrganizationLevel IS NOT NULL
"""

CLEAN_EMPLOYEE_REP_SELECT = """
SELECT * EXCLUDE (AddressLine1, AddressLine2, AdditionalContactInfo, Suffix, Title),
       [AddressLine1, AddressLine2] AS Address
FROM dim_employee
WHERE OrganizationNode IS NOT NULL OR OrganizationLevel IS NOT NULL
"""

CLEAN_FACT_SELECT = "SELECT * EXCLUDE (PurchaseOrderNumber) FROM fact_sales"

CLEAN_FACT_REP_SELECT = """
SELECT * EXCLUDE (Comment, CreditCardApprovalCode)
FROM fact_sales
WHERE EmployeeKey IS NOT NULL AND PurchaseOrderNumber IS NOT NULL
  AND CarrierTrackingNumber IS NOT NULL
"""

CLEAN_PRODUCT_REP_SELECT = "SELECT * EXCLUDE (DiscontinuedDate) FROM dim_product"


def with_star(body: str) -> str:
    """``body`` preceded by the star and its cleansed forms as CTEs."""
    return f"""
WITH fact_sales AS ({FACT_SALES_SELECT}),
dim_customer AS ({DIM_CUSTOMER_SELECT}),
dim_employee AS ({DIM_EMPLOYEE_SELECT}),
dim_product AS ({DIM_PRODUCT_SELECT}),
dim_date AS ({DIM_DATE_SELECT}),
clean_customer AS ({CLEAN_CUSTOMER_SELECT}),
clean_employee AS ({CLEAN_EMPLOYEE_SELECT}),
clean_employee_rep AS ({CLEAN_EMPLOYEE_REP_SELECT}),
clean_fact AS ({CLEAN_FACT_SELECT}),
clean_fact_rep AS ({CLEAN_FACT_REP_SELECT}),
clean_product_rep AS ({CLEAN_PRODUCT_REP_SELECT})
{body}
"""


FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_EMPLOYEE_SQL = with_star("SELECT * FROM dim_employee")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
CLEAN_CUSTOMER_SQL = with_star("SELECT * FROM clean_customer")
CLEAN_EMPLOYEE_SQL = with_star("SELECT * FROM clean_employee")
CLEAN_EMPLOYEE_REP_SQL = with_star("SELECT * FROM clean_employee_rep")
CLEAN_FACT_SQL = with_star("SELECT * FROM clean_fact")
CLEAN_FACT_REP_SQL = with_star("SELECT * FROM clean_fact_rep")
CLEAN_PRODUCT_REP_SQL = with_star("SELECT * FROM clean_product_rep")

STAGE_PERSON_NAMES_SQL = """
SELECT BusinessEntityID, concat_ws(' ', FirstName, LastName) AS EmployeeName, PersonType,
       NameStyle, Title, Suffix, EmailPromotion, AdditionalContactInfo, Demographics
FROM person
"""

STAGE_CURRENT_DEPARTMENT_SQL = """
SELECT BusinessEntityID, DepartmentID, GroupName FROM department_history WHERE EndDate IS NULL
"""

STAGE_CURRENT_COST_SQL = """
SELECT ProductID, StandardCost FROM product_cost_history WHERE EndDate IS NULL
"""

STAGE_ENGLISH_DESCRIPTIONS_SQL = """
SELECT ProductModelID, ProductDescriptionID, CultureID, Description
FROM product_description WHERE rtrim(CultureID) = 'en'
"""

STAGE_CUSTOMER_SQL = "SELECT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber FROM sales_customer"

STAGE_ADDRESS_SQL = """
SELECT AddressID, AddressLine1, AddressLine2, City, StateProvinceID, PostalCode, SpatialLocation
FROM postal_address
"""

STAGE_ENTITY_ADDRESS_SQL = "SELECT BusinessEntityID, AddressID FROM entity_address"

STAGE_STATE_SQL = """
SELECT StateProvinceID, StateProvinceCode, CountryRegionCode, IsOnlyStateProvinceFlag, Name AS stateName
FROM state_province
"""

STAGE_EMPLOYEE_SQL = """
SELECT BusinessEntityID, NationalIDNumber, LoginID, OrganizationNode, OrganizationLevel, JobTitle,
       BirthDate, MaritalStatus, Gender, HireDate, SalariedFlag, VacationHours, SickLeaveHours, CurrentFlag
FROM employee
"""

STAGE_PRODUCT_SQL = """
SELECT ProductID, Name AS productName, ProductNumber, MakeFlag, FinishedGoodsFlag, Color,
       SafetyStockLevel, ReorderPoint, StandardCost, ListPrice, Size, SizeUnitMeasureCode,
       WeightUnitMeasureCode, Weight, DaysToManufacture, ProductLine, Class, Style,
       ProductSubcategoryID, SubcategoryName AS subCategoryName, ProductCategoryID, ProductModelID,
       SellStartDate, SellEndDate, DiscontinuedDate
FROM product
"""

STAGE_ORDER_HEADER_SQL = """
SELECT SalesOrderID, RevisionNumber, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
       SalesOrderNumber, PurchaseOrderNumber, AccountNumber, CustomerID, SalesPersonID, TerritoryID,
       CreditCardApprovalCode, SubTotal, TaxAmt, Freight, TotalDue, Comment
FROM order_header
"""

STAGE_ORDER_DETAIL_SQL = """
SELECT SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber, OrderQty, ProductID, UnitPrice,
       UnitPriceDiscount, LineTotal
FROM order_detail
"""

EMPLOYEES_WITH_SALES_SQL = """
SELECT BusinessEntityID, NationalIDNumber, JobTitle FROM employee
WHERE BusinessEntityID IN (SELECT SalesPersonID FROM order_header)
"""

ORDER_YEARS_SQL = """
SELECT DISTINCT CAST(year(OrderDate) AS INTEGER) AS OrderYear FROM order_header WHERE OrderDate IS NOT NULL
"""

ORDER_COUNTS_SQL = """
SELECT COUNT(*) AS orders, COUNT(SalesPersonID) AS with_salesperson,
       COUNT(PurchaseOrderNumber) AS with_purchase_order
FROM order_header
"""

DATE_PREVIEW_SQL = with_star("SELECT * FROM dim_date ORDER BY DateKey LIMIT 5")
