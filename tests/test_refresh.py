"""Refreshes are repeatable, layer counts agree with them, a year-partitioned
fact prunes folders, and JDBC reads are described by the right options."""

from collections import Counter

from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.operators.quality import null_counts
from starhouse.operators.star import fact_sales
from starhouse.plans.layers import ALL_SALES, STAR_TABLES
from starhouse.plans.refresh import refresh
from starhouse.session import run_folder
from starhouse.sources import load_sources
from starhouse.schemas import SOURCE_SCHEMAS
from starhouse.sources.jdbc import JOINED_SOURCES, custom_schema, derived_table, range_options, source_query
from starhouse.sources.warehouse import Warehouse


def test_refresh_twice_gives_the_same_tables(spark, tiny_dir):
    warehouse = Warehouse(spark, run_folder(spark, "twice"), prefix="twice_")
    sources = load_sources(spark, tiny_dir)
    first = sorted(map(tuple, refresh(warehouse, sources, ALL_SALES).collect()))
    snapshot = Counter(map(tuple, warehouse.read("gold", "customer_lifetime_value").collect()))
    second = sorted(map(tuple, refresh(warehouse, sources, ALL_SALES).collect()))
    assert first == second
    assert Counter(map(tuple, warehouse.read("gold", "customer_lifetime_value").collect())) == snapshot
    for layer in ("bronze", "silver"):
        counted = sorted(map(tuple, warehouse.row_counts(layer).collect()))
        assert counted == sorted(r for r in first if r[0] == layer)


def test_null_profile_taken_while_writing_equals_a_scan(spark, odd_dir):
    warehouse = Warehouse(spark, run_folder(spark, "profile"), prefix="profile_")
    refresh(warehouse, load_sources(spark, odd_dir), ALL_SALES)
    stored = warehouse.read("quality", "silver_null_counts")
    for name in STAR_TABLES:
        found = stored.where(F.col("table_name") == name).select("column_name", "null_count")
        assert sorted(found.collect()) == sorted(null_counts(warehouse.read("silver", name)).collect())


def test_refresh_moves_and_stores_few_bytes(spark, tiny_dir, monkeypatch):
    from glob import glob

    from pyarrow.parquet import ParquetFile

    # Asking for rows in clusters would shuffle the whole fact once more.
    asked = []
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda self, *a, **k: asked.append(k.get("cluster_by")) or write(self, *a, **k))
    warehouse = Warehouse(spark, run_folder(spark, "small"), prefix="small_")
    refresh(warehouse, load_sources(spark, tiny_dir), ALL_SALES)
    assert not any(asked)
    for layer in ("silver", "gold"):
        files = glob(f"{warehouse.path(layer, 'factsales').removeprefix('file:')}/*.parquet")
        assert files and {ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
    # Persons are cut to employees before a join moves them.
    plan = jobs.dim_employee(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2


def test_year_partitions_prune_folders(spark, tiny_dir):
    warehouse = Warehouse(spark, run_folder(spark, "years"), prefix="years_")
    src = load_sources(spark, tiny_dir)
    fact = fact_sales(src["order_header"], src["order_detail"], src["product"], src["sales_customer"])
    warehouse.write(fact.withColumn("OrderYear", F.year("OrderDate")), "silver", "fact_by_year", partition_by=["OrderYear"])
    back = warehouse.read("silver", "fact_by_year")
    one_year = back.where(F.col("OrderYear") == 2023)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(OrderYear" in plan
    assert one_year.count() == fact.where(F.year("OrderDate") == 2023).count()
    assert back.count() == fact.count()


def test_joined_sources_supply_every_declared_column():
    """The queries run in DuckDB over empty tables with the database's columns."""
    import duckdb

    con = duckdb.connect()
    columns = {
        "HumanResources.EmployeeDepartmentHistory": "BusinessEntityID, DepartmentID, ShiftID, StartDate, EndDate, ModifiedDate",
        "HumanResources.Department": "DepartmentID, Name, GroupName, ModifiedDate",
        "Production.Product": ", ".join(
            c for c in SOURCE_SCHEMAS["product"].names if c not in ("SubcategoryName", "ProductCategoryID")
        ),
        "Production.ProductSubcategory": "ProductSubcategoryID, ProductCategoryID, Name, ModifiedDate",
        "Production.ProductDescription": "ProductDescriptionID, Description, ModifiedDate",
        "Production.ProductModelProductDescriptionCulture": "ProductModelID, ProductDescriptionID, CultureID, ModifiedDate",
    }
    for schema in ("HumanResources", "Production"):
        con.execute(f"CREATE SCHEMA {schema}")
    for table, names in columns.items():
        con.execute(f"CREATE TABLE {table} ({', '.join(f'{n.strip()} INT' for n in names.split(','))})")
    for name in JOINED_SOURCES:
        query = source_query(name).replace("[", '"').replace("]", '"')
        assert [d[0] for d in con.execute(f"SELECT * FROM {query}").description] == SOURCE_SCHEMAS[name].names


def test_partitioned_table_has_few_files_per_folder(spark, scratch):
    rows = spark.range(0, 4000, numPartitions=40).selectExpr("id", "id % 5 AS year")
    warehouse = Warehouse(spark, scratch, prefix="files_test_")
    warehouse.write(rows, "gold", "by_year", partition_by=["year"])
    assert len(warehouse.read("gold", "by_year").inputFiles()) <= 10


def test_jdbc_read_options():
    assert derived_table("[Sales].[Customer]") == "(SELECT * FROM [Sales].[Customer]) AS src"
    assert range_options("SalesOrderID", 43659, 75123, 16) == {
        "partitionColumn": "SalesOrderID",
        "lowerBound": "43659",
        "upperBound": "75123",
        "numPartitions": "16",
    }
    schema = custom_schema("sales_customer")
    assert schema.startswith("CustomerID bigint, PersonID bigint")
    assert "ModifiedDate timestamp_ntz" in schema


def test_loads_replace_what_a_named_target_holds(spark, tiny_dir, odd_dir):
    first = jobs.bronze_stage_load(spark, odd_dir, target="nightly").collect()
    again = jobs.bronze_stage_load(spark, tiny_dir, target="nightly").collect()
    assert first != again
    for row in again:
        assert spark.table(f"nightly_{row.layer}.{row.table_name}").count() == row.row_count
