"""Edge cases on small frames built here, with odd rows included. All names
and amounts are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions import full_name, rtrim_equals
from starhouse.operators import cleanse, marts, star
from starhouse.operators.ordering import ntile_of, with_position
from starhouse.operators.quality import duplicate_keys, non_null_counts, null_counts, null_flags
from starhouse.operators.staging import STAGES, stage
from starhouse.schemas import SOURCE_SCHEMAS
from starhouse.sources.files import SchemaMismatchError, conform
from starhouse.sources.text import read_text_table, write_text_table

FACT_SCHEMA = (
    "SalesOrderID long, CustomerKey long, EmployeeKey long, ProductKey long, "
    "OrderDate timestamp_ntz, TotalDue decimal(19,4), LineTotal decimal(19,4)"
)


def ts(y, m, d, h=0, mi=0, s=0):
    return dt.datetime(y, m, d, h, mi, s)


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_clv_counts_order_total_per_line(spark):
    # orders of 100 (3 lines) and 40 (1 line)
    fact = fact_rows(spark, [
        (1, 7, None, 1, ts(2024, 1, 1), Decimal("100"), Decimal("10")),
        (1, 7, None, 2, ts(2024, 1, 1), Decimal("100"), Decimal("10")),
        (1, 7, None, 2, ts(2024, 1, 1), Decimal("100"), Decimal("10")),
        (2, 7, None, 1, ts(2024, 2, 1), Decimal("40"), Decimal("40")),
    ])
    row = marts.customer_lifetime_value(fact).collect()[0]
    assert (row.TotalRevenue, row.NumberOfOrders, row.CLV) == (Decimal("340"), 2, Decimal("170"))
    row = marts.customer_lifetime_value(fact, grain="order").collect()[0]
    assert (row.TotalRevenue, row.NumberOfOrders, row.CLV) == (Decimal("140"), 2, Decimal("70"))


def test_clv_rounds_half_up_and_overflows_to_null(spark):
    fact = fact_rows(spark, [
        (1, 1, None, 1, ts(2024, 1, 1), Decimal("21903.8629"), Decimal("1")),
        (2, 1, None, 1, ts(2024, 1, 2), Decimal("0"), Decimal("1")),
        (3, 2, None, 1, ts(2024, 1, 3), Decimal("999999.9999"), Decimal("1")),
        (4, 3, None, 1, ts(2024, 1, 3), Decimal("1000000.0000"), Decimal("1")),
    ])
    got = {r.CustomerKey: r.CLV for r in marts.customer_lifetime_value(fact).collect()}
    assert got[1] == Decimal("10951.9315")
    assert got[2] == Decimal("999999.9999")
    assert got[3] is None


def test_employee_mean_rounds_twice_and_multiplies_by_copies(spark):
    fact = fact_rows(spark, [
        (1, 1, 5, 1, ts(2024, 1, 1), Decimal("1.0000"), Decimal("1")),
        (1, 1, 5, 2, ts(2024, 1, 1), Decimal("1.0000"), Decimal("1")),
        (2, 1, 5, 1, ts(2024, 1, 2), Decimal("2.0001"), Decimal("1")),
        (3, 1, None, 1, ts(2024, 1, 2), Decimal("9"), Decimal("1")),
        (4, 1, 99, 1, ts(2024, 1, 2), Decimal("9"), Decimal("1")),
    ])
    employees = spark.createDataFrame(
        [(5, "Ann Lee"), (5, "Ann Lee")], "EmployeeID long, EmployeeName string"
    )
    rows = marts.employee_sales_performance(fact, employees).collect()
    assert len(rows) == 1
    r = rows[0]
    # three lines, each counted twice (two dimension rows)
    assert r.TotalSales == Decimal("8.0002")
    # mean 4.0001 / 3 = 1.33336666.. -> 1.33336667 -> 1.3334
    assert r.AvgOrderValue == Decimal("1.3334")
    assert r.TotalOrders == 2


def test_churn_cutoff_is_midnight_and_strict(spark):
    latest = ts(2024, 6, 30, 15)
    cutoff_day = ts(2024, 4, 1)  # 2024-06-30 minus 90 days
    fact = fact_rows(spark, [
        (1, 1, None, 1, latest, Decimal("1"), Decimal("1")),
        (2, 2, None, 1, cutoff_day, Decimal("1"), Decimal("1")),
        (3, 3, None, 1, cutoff_day + dt.timedelta(seconds=1), Decimal("1"), Decimal("1")),
        (4, 4, None, 1, ts(2023, 1, 1), Decimal("1"), Decimal("1")),
        (5, 4, None, 1, ts(2023, 2, 1), Decimal("1"), Decimal("1")),
    ])
    customers = spark.createDataFrame(
        [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (4, "D"), (9, "Z")],
        "CustomerID long, CustomerName string",
    )
    got = {(r.CustomerID, r.CustomerName, r.LastPurchaseDate) for r in marts.customer_churn(fact, customers).collect()}
    assert got == {(2, "B", cutoff_day), (4, "D", ts(2023, 2, 1))}


def test_full_name_skips_nulls_and_keeps_values(spark):
    df = spark.createDataFrame(
        [(" Zoë ", "Li"), (None, "Li"), ("Ann", None), (None, None), ("", "X")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(full_name("a", "b")).collect()]
    assert got == [" Zoë  Li", "Li", "Ann", "", " X"]


def test_language_code_ignores_trailing_blanks_only(spark):
    df = spark.createDataFrame([("en    ",), (" en",), ("EN",), (None,), ("en",)], "c string")
    got = [r[0] for r in df.where(rtrim_equals("c", "en")).collect()]
    assert got == ["en    ", "en"]


def test_staging_keeps_repeats_and_open_rows(spark):
    rows = [
        (1, 10, "Sales", "Sales and Marketing", 1, dt.date(2020, 1, 1), None, ts(2020, 1, 1)),
        (1, 10, "Sales", "Sales and Marketing", 1, dt.date(2020, 1, 1), None, ts(2020, 1, 1)),
        (2, 11, "R&D", "Research", 1, dt.date(2019, 1, 1), dt.date(2020, 1, 1), ts(2020, 1, 1)),
    ]
    src = spark.createDataFrame(rows, SOURCE_SCHEMAS["department_history"])
    out = stage(src, STAGES["current_department"]).collect()
    assert [tuple(r) for r in out] == [(1, 10, "Sales and Marketing")] * 2


def test_fact_semi_joins_never_multiply(spark):
    header = spark.createDataFrame(
        [(1, 100, 7), (2, 101, 8), (3, 102, 7)], "SalesOrderID long, CustomerID long, SalesPersonID long"
    )
    for c in ["RevisionNumber int", "OrderDate timestamp_ntz", "DueDate timestamp_ntz",
              "ShipDate timestamp_ntz", "Status int", "OnlineOrderFlag boolean",
              "SalesOrderNumber string", "PurchaseOrderNumber string", "AccountNumber string",
              "CreditCardApprovalCode string", "SubTotal decimal(19,4)", "TaxAmt decimal(19,4)",
              "Freight decimal(19,4)", "TotalDue decimal(19,4)", "Comment string"]:
        name, dtype = c.split()
        header = header.withColumn(name, F.lit(None).cast(dtype))
    detail = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 5), (2, 2, 6), (3, 3, 404), (4, 4, 5)],
        "SalesOrderID long, SalesOrderDetailID long, ProductID long",
    )
    for c in ["CarrierTrackingNumber string", "OrderQty int", "UnitPrice decimal(19,4)",
              "UnitPriceDiscount decimal(19,4)", "LineTotal decimal(19,4)"]:
        name, dtype = c.split()
        detail = detail.withColumn(name, F.lit(None).cast(dtype))
    product = spark.createDataFrame([(5,), (5,), (6,)], "ProductID long")
    customer = spark.createDataFrame([(100,), (100,), (102,)], "CustomerID long")
    fact = star.fact_sales(header, detail, product, customer)
    got = sorted((r.SalesOrderID, r.ProductKey, r.CustomerKey, r.EmployeeKey) for r in fact.collect())
    # order 2 has an unknown customer, order 3 an unknown product, order 4 no header
    assert got == [(1, 5, 100, 7), (1, 5, 100, 7)]


def test_dim_product_multiplies_by_open_costs_and_texts(spark):
    product = spark.createDataFrame(
        [(1, "Bike", 10), (2, "Cap", None), (3, "Tube", 30)],
        "ProductID long, productName string, ProductModelID long",
    )
    for f in SOURCE_SCHEMAS["product"].fields:
        if f.name not in ("ProductID", "Name", "ProductModelID", "ProductSubcategoryID",
                          "SubcategoryName", "ProductCategoryID", "ModifiedDate"):
            product = product.withColumn(f.name, F.lit(None).cast(f.dataType))
    product = product.withColumn("subCategoryName", F.lit(None).cast("string"))
    costs = spark.createDataFrame([(1, Decimal("1")), (1, Decimal("2"))], "ProductID long, StandardCost decimal(19,4)")
    texts = spark.createDataFrame(
        [(10, 1, "en    ", "one"), (10, 2, "en", "two")],
        "ProductModelID long, ProductDescriptionID long, CultureID string, Description string",
    )
    dim = star.dim_product(product, costs, texts)
    counts = {r.ProductID: r["count"] for r in dim.groupBy("ProductID").count().collect()}
    assert counts == {1: 4, 2: 1, 3: 1}
    assert dim.where("ProductID = 3").first().Description is None


def test_profiles_filter_employees_differently(spark):
    rows = [(1, b"\x01", 1), (2, None, 2), (3, b"\x02", None), (4, None, None)]
    dim = spark.createDataFrame(rows, "EmployeeID long, OrganizationNode binary, OrganizationLevel int")
    for c in ["AdditionalContactInfo", "Suffix", "Title", "AddressLine1", "AddressLine2"]:
        dim = dim.withColumn(c, F.lit("x"))
    both = sorted(r.EmployeeID for r in cleanse.clean_employee(dim).collect())
    either = sorted(r.EmployeeID for r in cleanse.clean_employee_rep(dim).collect())
    assert both == [1]
    assert either == [1, 2, 3]
    assert cleanse.clean_employee_rep(dim).columns[-1] == "Address"


def test_clean_fact_rep_keeps_empty_strings(spark):
    fact = spark.createDataFrame(
        [(1, 5, "", "t"), (2, None, "p", "t"), (3, 5, None, "t"), (4, 5, "p", ""), (5, 99, "p", "t")],
        "SalesOrderID long, EmployeeKey long, PurchaseOrderNumber string, CarrierTrackingNumber string",
    ).withColumn("Comment", F.lit("c")).withColumn("CreditCardApprovalCode", F.lit("a"))
    got = sorted(r.SalesOrderID for r in cleanse.clean_fact_rep(fact).collect())
    assert got == [1, 4, 5]


def test_null_profiles_agree_and_ignore_nan(spark):
    df = spark.createDataFrame(
        [(1.0, None, "a"), (float("nan"), "x", None), (None, "y", None), (None, "y", None)],
        "d double, s string, `odd name` string",
    )
    nulls = {r.column_name: r.null_count for r in null_counts(df).collect()}
    filled = {r.column_name: r.non_null_count for r in non_null_counts(df).collect()}
    flags = {r.column_name: r.has_nulls for r in null_flags(df).collect()}
    assert nulls == {"d": 2, "s": 1, "odd name": 3}
    assert all(nulls[c] + filled[c] == 4 for c in nulls)
    assert flags == {"d": True, "s": True, "odd name": True}
    assert [r.column_name for r in null_counts(df).collect()] == ["d", "s", "odd name"]
    empty = df.limit(0)
    assert {r.null_count for r in null_counts(empty).collect()} == {0}
    assert {r.has_nulls for r in null_flags(empty).collect()} == {False}


def test_duplicate_keys_groups_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    got = {(r.k, r.row_count) for r in duplicate_keys(df, ["k"]).collect()}
    assert got == {(1, 2), (None, 2)}


def test_conform_fails_on_type_difference(spark):
    df = spark.createDataFrame([(1, "a")], "customerid int, AccountNumber string")
    declared = T.StructType([
        T.StructField("CustomerID", T.LongType()),
        T.StructField("AccountNumber", T.StringType()),
    ])
    with pytest.raises(SchemaMismatchError):
        conform(df, declared, "t")
    ok = conform(spark.createDataFrame([(1, "a")], "customerid long, accountnumber string"), declared, "t")
    assert ok.columns == ["CustomerID", "AccountNumber"]


def test_text_round_trip_keeps_every_value(spark, scratch):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("b", T.BinaryType()),
        T.StructField("a", T.ArrayType(T.StringType(), True)),
        T.StructField("d", T.DecimalType(19, 4)),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
        T.StructField("f", T.BooleanType()),
    ])
    rows = [
        (1, "plain", b"\x00\x01\xff", ["x", None], Decimal("1.2300"), ts(2024, 1, 1, 1, 2, 3), dt.date(2024, 1, 1), True),
        (2, "", b"", [], Decimal("-0.0001"), None, None, False),
        (3, None, None, None, None, None, None, None),
        (4, "\\N", b"\\N", ["\\N", ""], Decimal("0"), ts(2024, 2, 29), dt.date(1999, 12, 31), None),
        (5, "a\x01b\nc\rd\\e\\b\\n", b"\n", ["\x01", "\n"], Decimal("123456789012345.6789"), ts(2021, 1, 1, 0, 0, 0), None, True),
        (6, "CM ", None, [None], None, None, None, None),
        (7, "Zoë 東京 ​", None, ["ü"], None, None, None, None),
        (7, "Zoë 東京 ​", None, ["ü"], None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = scratch + "/text"
    write_text_table(df, path)
    back = read_text_table(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    lines = spark.read.text(path).collect()
    assert len(lines) == len(rows)
    assert all(v.value.count("\x01") == len(schema.fields) - 1 for v in lines)


def test_positions_match_a_sorted_enumeration(spark):
    rows = [(i % 7, i) for i in range(200)] + [(3, 1000), (None, 1001)]
    df = spark.createDataFrame(rows, "v long, id long").repartition(5)
    got = {r.id: r.position for r in with_position(df, F.asc_nulls_first("v"), "id").collect()}
    expected_order = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    assert got == {r[1]: i + 1 for i, r in enumerate(expected_order)}


@pytest.mark.parametrize("total", [1, 4, 5, 7, 13, 100])
def test_ntile_formula_matches_sql_ntile(spark, total):
    df = spark.range(1, total + 1).withColumnRenamed("id", "p")
    got = [r.g for r in df.select("p", ntile_of("p", F.lit(total), 5).alias("g")).orderBy("p").collect()]
    df.createOrReplaceTempView("positions")
    expected = [r.g for r in spark.sql("SELECT p, ntile(5) OVER (ORDER BY p) AS g FROM positions ORDER BY p").collect()]
    assert got == expected


def test_wider_ratio_type_keeps_large_values(spark):
    fact = fact_rows(spark, [(1, 3, None, 1, ts(2024, 1, 3), Decimal("1000000.0000"), Decimal("1"))])
    row = marts.customer_lifetime_value(fact, precision=12, scale=4).collect()[0]
    assert row.CLV == Decimal("1000000.0000")


def test_first_rows_follow_the_order(spark):
    from starhouse.operators.quality import first_rows

    df = spark.createDataFrame([(i,) for i in range(50)], "k long").repartition(4)
    assert [r.k for r in first_rows(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]
    assert first_rows(df, 5).count() == 5


def test_dense_rank_within_groups_matches_a_window(spark):
    from pyspark.sql import Window

    from starhouse.operators.analytics import dense_rank_within

    rows = [(g, v, i) for i, (g, v) in enumerate(
        [(1, 5), (1, 5), (1, 3), (1, None), (2, 7), (None, 1), (None, 1), (None, 4), (3, 0)]
    )]
    df = spark.createDataFrame(rows, "g long, v long, id long").repartition(3)
    got = {r.id: r.rk for r in dense_rank_within(df, "g", "v", "rk").collect()}
    window = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    expected = {r.id: r.rk for r in df.withColumn("rk", F.dense_rank().over(window)).collect()}
    assert got == expected
