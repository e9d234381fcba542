"""Model jobs: held-out quality for the classifier, a brute-force fit for the
forecast, and structural checks for segments and recommendations."""

from collections import defaultdict

import numpy as np

from starhouse import jobs
from starhouse.models.churn import holdout_auc
from starhouse.models.forecast import monthly_revenue
from starhouse.sources import load_sources


def test_churn_model_beats_chance_on_held_out_customers(spark, small_dir):
    # About 500 held-out customers: an AUC of 0.55 is two standard errors
    # above chance. Several splits guard against one lucky split.
    fact = jobs.fact_sales(spark, small_dir)
    scores = [holdout_auc(fact, seed=seed) for seed in (1, 2, 3)]
    assert min(scores) > 0.55
    assert sum(scores) / len(scores) > 0.6
    scored = jobs.churn_propensity_model(spark, small_dir)
    rows = scored.collect()
    assert len(rows) == len({r.CustomerKey for r in rows})
    assert len(rows) == jobs.fact_sales(spark, small_dir).select("CustomerKey").distinct().count()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_churn_model_scores_after_the_session_observed_a_metric(spark, small_dir):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = jobs.churn_propensity_model(spark, small_dir)
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored.collect())


def test_segments_cover_every_customer_once(spark, small_dir):
    seg = jobs.customer_segments_kmeans(spark, small_dir)
    rows = seg.collect()
    assert len(rows) == len({r.CustomerID for r in rows})
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    src = load_sources(spark, small_dir)
    known = src["order_header"].join(src["sales_customer"].select("CustomerID"), "CustomerID", "left_semi")
    assert len(rows) == known.select("CustomerID").distinct().count()


def test_forecast_matches_least_squares_fit(spark, small_dir):
    header = load_sources(spark, small_dir)["order_header"]
    history = defaultdict(list)
    for r in monthly_revenue(header).collect():
        history[r.TerritoryID].append((r.t, r.revenue))
    forecast = jobs.monthly_sales_forecast(spark, small_dir).collect()
    assert len(forecast) == 3 * len(history)
    for r in forecast:
        points = sorted(history[r.TerritoryID])
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points], dtype=float)
        slope, intercept = np.polyfit(t, y, 1) if len(points) > 1 else (0.0, y[0])
        assert abs(r.slope - slope) <= 1e-6 * max(1.0, abs(slope))
        assert abs(r.intercept - intercept) <= 1e-6 * max(1.0, abs(intercept))


def test_history_holds_all_revenue_of_orders_without_territory(spark, small_dir):
    header = load_sources(spark, small_dir)["order_header"]
    expected = defaultdict(float)
    for r in header.select("TerritoryID", "TotalDue").collect():
        expected[r.TerritoryID] += float(r.TotalDue)
    got = defaultdict(float)
    for r in monthly_revenue(header).collect():
        got[r.TerritoryID] += r.revenue
    assert expected[None] > 0
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1 for k, v in expected.items())


def test_recommendations_are_ranked_and_new_to_the_customer(spark, small_dir):
    recs = jobs.product_recommendations(spark, small_dir).collect()
    by_customer = defaultdict(list)
    for r in recs:
        by_customer[r.CustomerKey].append(r)
    for rows in by_customer.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 5
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    bought = {
        (r.CustomerKey, r.ProductKey)
        for r in jobs.fact_sales(spark, small_dir).select("CustomerKey", "ProductKey").distinct().collect()
    }
    assert recs and not bought & {(r.CustomerKey, r.ProductKey) for r in recs}


def test_recommendations_add_up_the_shares_of_partners(spark):
    from starhouse.models.recommend import recommend

    big = 2**40  # keys beyond 32 bits
    orders = {1: (big, [1, 2]), 2: (big + 1, [1, 2]), 3: (big + 2, [1, 3]), 4: (big + 3, [1, 3]), 5: (big + 4, [1, 3]), 6: (big + 5, [1])}
    lines = [(order, customer, big + p) for order, (customer, products) in orders.items() for p in products]
    fact = spark.createDataFrame(lines, "SalesOrderID long, CustomerKey long, ProductKey long")
    got = {(r.CustomerKey - big, r.rank): (r.ProductKey - big, round(r.score, 6)) for r in recommend(fact).collect()}
    assert got[5, 1] == (3, 0.5) and got[5, 2] == (2, round(2 / 6, 6))
    assert got[0, 1] == (3, 0.5) and (0, 2) not in got


def test_every_partner_of_a_product_votes(spark):
    from starhouse.models.recommend import recommend

    # The customer, and how many products from 0 on; shares of 1/2 add up exactly.
    orders = {1: (1, 251), 2: (1, 251), 3: (2, 201), 4: (2, 201)}
    lines = [(order, customer, p) for order, (customer, count) in orders.items() for p in range(count)]
    fact = spark.createDataFrame(lines, "SalesOrderID long, CustomerKey long, ProductKey long")
    got = sorted((r.CustomerKey, r.rank, r.ProductKey, r.score) for r in recommend(fact).collect())
    assert got == [(2, i, 200 + i, 100.5) for i in range(1, 6)]


def test_votes_are_added_up_in_groups_and_blocks_without_a_join(spark, monkeypatch):
    from starhouse.models import recommend

    rng = np.random.default_rng(5)
    orders = {o: (int(rng.integers(40)), set(rng.integers(0, 25, 4).tolist())) for o in range(300)}
    lines = [(o, customer, p) for o, (customer, products) in orders.items() for p in products]
    together, own = defaultdict(int), defaultdict(set)
    for customer, products in orders.values():
        own[customer] |= products
        for a in products:
            for b in products:
                together[a, b] += 1
    expected = {}
    for customer, products in own.items():
        scores = {
            b: sum(together[a, b] / together[a, a] for a in sorted(products) if together[a, b] >= 2)
            for b in range(25) if b not in products
        }
        best = sorted((b for b in scores if scores[b] > 0), key=lambda b: (-round(scores[b], 9), b))[:5]
        expected |= {(customer, i): (b, round(scores[b], 9)) for i, b in enumerate(best, 1)}
    monkeypatch.setattr(recommend, "GROUP_PURCHASES", 100)
    monkeypatch.setattr(recommend, "BLOCK_LINKS", 60)
    monkeypatch.setattr(recommend, "RUN_VOTES", 50)
    fact = spark.createDataFrame(lines, "SalesOrderID long, CustomerKey long, ProductKey long")
    got = recommend.recommend(fact)
    assert {(r.CustomerKey, r.rank): (r.ProductKey, round(r.score, 9)) for r in got.collect()} == expected
    # A join of purchases with partners would store every vote.
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_recommendations_find_held_out_purchases_better_than_chance(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from starhouse.models.recommend import recommend

    fact = jobs.fact_sales(spark, small_dir)
    latest = Window.partitionBy("CustomerKey")
    marked = fact.withColumn("_last", F.max("SalesOrderID").over(latest))
    train = marked.where(F.col("SalesOrderID") != F.col("_last")).drop("_last")
    held = marked.where(F.col("SalesOrderID") == F.col("_last")).select("CustomerKey", "ProductKey").distinct()
    recs = recommend(train).select("CustomerKey", "ProductKey")
    # Only products new to a known customer can be found.
    known = train.select("CustomerKey", "ProductKey").distinct()
    scored = held.join(known, "CustomerKey", "left_semi").join(known, ["CustomerKey", "ProductKey"], "left_anti")
    hits = scored.join(recs, ["CustomerKey", "ProductKey"], "left_semi").count()
    chance = 5 / fact.select("ProductKey").distinct().count()
    print("held-out share found", hits / scored.count(), "chance", chance, "pairs", scored.count())
    assert hits / scored.count() > 1.5 * chance


def test_forecast_beats_last_month_on_held_out_months(spark, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from starhouse.models.forecast import linear_forecast

    header = load_sources(spark, small_dir)["order_header"]
    cutoff = header.agg(F.max("OrderDate")).first()[0]
    first_held = (dt.date(cutoff.year, cutoff.month, 1) - dt.timedelta(days=62)).replace(day=1)
    train = header.where(F.col("OrderDate") < F.lit(first_held).cast("timestamp_ntz"))
    forecast = {(r.TerritoryID, r.month): r.forecast_revenue for r in linear_forecast(train).collect()}
    actual = {(r.TerritoryID, r.month): r.revenue for r in monthly_revenue(header).collect()}
    last_month = (first_held - dt.timedelta(days=1)).replace(day=1)
    history = {(r.TerritoryID, r.month): r.revenue for r in monthly_revenue(train).collect()}
    trend_error = sum(abs(f - actual.get(k, 0.0)) for k, f in forecast.items())
    naive_error = sum(abs(history.get((k[0], last_month), 0.0) - actual.get(k, 0.0)) for k in forecast)
    assert {m for _, m in forecast} == {first_held, (first_held + dt.timedelta(days=32)).replace(day=1),
                                        (first_held + dt.timedelta(days=63)).replace(day=1)}
    assert trend_error < naive_error
