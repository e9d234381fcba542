"""Streams fed in several arrival batches, stopped and restarted, end with the
same result as a batch computation over the whole table."""

import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.operators.star import fact_sales
from starhouse.plans.incremental import IncrementalFact
from starhouse.schemas import ORDER_DETAIL, ORDER_HEADER
from starhouse.sources import load_sources
from starhouse.streaming.orders import (
    daily_revenue,
    read_fact_append,
    read_landing,
    start_daily_revenue,
    start_fact_append,
)


def land(df, folder, prefix, parts, column):
    """Write ``df`` as ``parts`` arrival files split on ``column``."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp-{prefix}-{i}"))
        written = [f for f in os.listdir(os.path.join(folder, f"tmp-{prefix}-{i}")) if f.endswith(".parquet")]
        os.rename(
            os.path.join(folder, f"tmp-{prefix}-{i}", written[0]),
            os.path.join(folder, f"{prefix}-{i:03d}.parquet"),
        )


def test_daily_revenue_survives_restart(spark, small_dir, scratch):
    headers = load_sources(spark, small_dir)["order_header"]
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(headers, staging, "order_header", 4, "SalesOrderID")
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.rename(os.path.join(staging, f), os.path.join(landing, f))
        stream = read_landing(spark, landing, ORDER_HEADER, "order_header*.parquet", files_per_batch=1)
        start_daily_revenue(stream, out, checkpoint).awaitTermination()
    got = Counter(map(tuple, spark.read.parquet(out).collect()))
    expected = Counter(map(tuple, daily_revenue(headers).collect()))
    assert got == expected


def test_fact_append_survives_restart_without_duplicates(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(src["order_detail"], staging, "order_detail", 3, "SalesOrderID")
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for batch in (files[:1], files[1:], []):
        for f in batch:
            os.rename(os.path.join(staging, f), os.path.join(landing, f))
        lines = read_landing(spark, landing, ORDER_DETAIL, "order_detail*.parquet", files_per_batch=1)
        start_fact_append(
            lines, src["order_header"], src["product"], src["sales_customer"], out, checkpoint
        ).awaitTermination()
    got = Counter(map(tuple, read_fact_append(spark, out).collect()))
    full = fact_sales(src["order_header"], src["order_detail"], src["product"], src["sales_customer"])
    expected = Counter(
        map(tuple, full.select("SalesOrderID", "ProductKey", "CustomerKey", "LineTotal", "TotalDue").collect())
    )
    assert got == expected


def test_incremental_merge_equals_rebuild_and_is_idempotent(spark, odd_dir, scratch):
    src = load_sources(spark, odd_dir)
    latest = src["order_header"].agg(F.max("ModifiedDate")).first()[0]
    import datetime as dt

    fact = IncrementalFact(spark, os.path.join(scratch, "fact"))
    fact.load(src, latest - dt.timedelta(days=60))
    assert fact.merge(src) is True
    version = fact.state()
    assert fact.merge(src) is False
    assert fact.state() == version
    rebuilt = fact_sales(src["order_header"], src["order_detail"], src["product"], src["sales_customer"])
    assert Counter(map(tuple, fact.current().collect())) == Counter(map(tuple, rebuilt.collect()))


def test_merge_rewrites_changed_ranges_only(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    product = src["product"]
    known = src["order_detail"].join(product, "ProductID", "left_semi")
    rarest = known.groupBy("ProductID").count().orderBy("count", "ProductID").first().ProductID
    early = dict(src, product=product.where(F.col("ProductID") != rarest))
    latest = src["order_header"].agg(F.max("ModifiedDate")).first()[0]
    fact = IncrementalFact(spark, os.path.join(scratch, "fact"), orders_per_range=40)
    fact.load(early, latest)
    fact.merge(early)
    before = {r.order_range: r.version for r in fact._newest().collect()}
    assert fact.merge(early) is False
    # The missing product arrives: its lines enter, and only their ranges are written.
    assert fact.merge(src) is True
    after = {r.order_range: r.version for r in fact._newest().collect()}
    waited = known.where(F.col("ProductID") == rarest).selectExpr("SalesOrderID div 40").distinct().collect()
    changed = {name for name, version in after.items() if version != before.get(name)}
    assert changed and changed <= {r[0] for r in waited} and len(changed) < len(after)
    rebuilt = fact_sales(src["order_header"], src["order_detail"], product, src["sales_customer"])
    assert Counter(map(tuple, fact.current().collect())) == Counter(map(tuple, rebuilt.collect()))


def test_stream_jobs_resume_in_a_named_folder(spark, tiny_dir, scratch):
    tables, half = load_sources(spark, tiny_dir), F.col("SalesOrderID") % 2 == 0
    source = os.path.join(scratch, "source")
    path = lambda name: os.path.join(source, f"{name}.parquet")
    for name, table in tables.items():
        (table.where(half) if name in ("order_header", "order_detail") else table).write.parquet(path(name))
    targets = {jobs.streaming_fact_append: "lines", jobs.streaming_daily_revenue: "days"}
    run = lambda: {
        job: Counter(map(tuple, job(spark, source, os.path.join(scratch, target)).collect())) for job, target in targets.items()
    }
    first = run()
    assert run() == first
    for name in ("order_header", "order_detail"):
        tables[name].where(~half).write.mode("append").parquet(path(name))
    assert run() == {job: Counter(map(tuple, job(spark, tiny_dir).collect())) for job in targets}


def test_jobs_stream_tables_stored_as_folders(spark, small_dir, scratch):
    for name, table in load_sources(spark, small_dir).items():
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.streaming_fact_append, jobs.streaming_daily_revenue):
        got, expected = (Counter(map(tuple, job(spark, folder).collect())) for folder in (scratch, small_dir))
        assert got == expected and got
    fact = jobs.fact_sales(spark, small_dir).count()
    assert jobs.streaming_fact_append(spark, scratch).count() == fact


def test_lines_wait_for_a_header_that_arrives_later(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    headers, landing, out = (os.path.join(scratch, x) for x in ("headers", "landing", "out"))
    middle = src["order_detail"].approxQuantile("SalesOrderID", [0.5], 0.01)[0]
    early = F.col("SalesOrderID") < middle
    read_headers = lambda: spark.read.schema(ORDER_HEADER).parquet(headers)
    # All lines but one part come first, with only the early headers there.
    for lines, known in ((F.col("SalesOrderDetailID") % 10 != 0, early), (F.col("SalesOrderDetailID") % 10 == 0, ~early)):
        src["order_header"].where(known).write.mode("append").parquet(headers)
        src["order_detail"].where(lines).write.mode("append").parquet(landing)
        start_fact_append(
            read_landing(spark, landing, ORDER_DETAIL), read_headers, src["product"], src["sales_customer"],
            out, os.path.join(scratch, "cp"),
        ).awaitTermination()
    got = Counter(map(tuple, read_fact_append(spark, out).select("SalesOrderID", "ProductKey", "LineTotal").collect()))
    full = fact_sales(src["order_header"], src["order_detail"], src["product"], src["sales_customer"])
    assert got == Counter(map(tuple, full.select("SalesOrderID", "ProductKey", "LineTotal").collect()))


def test_replayed_batch_and_late_tables_add_each_line_once(spark, scratch):
    """Made-up lines, of which one waits for its header, one for its product and one for its customer."""
    folder = lambda name: os.path.join(scratch, name)
    tables = {"headers": "SalesOrderID long, CustomerID long, TotalDue decimal(19,4)", "products": "ProductID long",
              "customers": "CustomerID long"}
    add = lambda name, rows: spark.createDataFrame(rows, tables[name]).write.mode("append").parquet(folder(name))
    read = lambda name: lambda: spark.read.schema(tables[name]).parquet(folder(name))
    schema = "SalesOrderID long, ProductID long, LineTotal decimal(19,4)"

    def run():
        lines = spark.readStream.schema(schema).parquet(folder("lines"))
        start_fact_append(lines, read("headers"), read("products"), read("customers"), folder("out"), folder("cp")).awaitTermination()
        return sorted((row.SalesOrderID, row.ProductKey) for row in read_fact_append(spark, folder("out")).collect())

    arrive = lambda rows: spark.createDataFrame(rows, schema).write.mode("append").parquet(folder("lines"))
    add("headers", [(1, 5, Decimal(9)), (3, 6, Decimal(9))])
    add("products", [(7,)])
    add("customers", [(5,)])
    arrive([(1, 7, Decimal(1)), (1, 7, Decimal(1)), (2, 7, Decimal(1)), (1, 8, Decimal(1)), (3, 7, Decimal(1)), (None, 7, Decimal(1))])
    assert run() == [(1, 7), (1, 7)]
    # A stop before the first batch was committed: it is replayed with the header there.
    add("headers", [(2, 5, Decimal(9))])
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(folder("cp"), "commits", name))
    assert run() == [(1, 7), (1, 7), (2, 7)]
    add("products", [(8,)])
    add("customers", [(6,)])
    arrive([(1, 7, Decimal(2))])
    assert run() == [(1, 7), (1, 7), (1, 7), (1, 8), (2, 7), (3, 7)]
    arrive([(9, 9, Decimal(2))])
    assert run() == [(1, 7), (1, 7), (1, 7), (1, 8), (2, 7), (3, 7)]
