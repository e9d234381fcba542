"""starhouse: a sales data warehouse built on Spark.

The package loads the raw tables of a retail sales database, stages them in a
bronze layer, models them as a star (customer, employee, product and date
dimensions around an order-line fact) in a silver layer, cleanses the star and
computes business marts in a gold layer. Every transformation is a function from
DataFrames to a DataFrame made of Spark's built-in operators, so Catalyst plans
the joins, aggregations and scans.

Sub-packages:

* ``sources``    -- declared schemas, table readers, JDBC extraction, layer writers.
* ``functions``  -- column expressions shared by the transformations.
* ``operators``  -- staging, star, cleansing, marts, data quality and analytics.
* ``plans``      -- layer loads and full refreshes that write tables.
* ``streaming``  -- Structured Streaming jobs over arriving orders and lines.
* ``models``     -- Spark ML jobs (churn, segments, forecasts, recommendations).
* ``jobs``       -- one function per named job taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
