"""Account history, stored marts, named targets and the export for analysts."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.operators import export, matching, surveys
from starhouse.plans.history import AccountHistory
from starhouse.plans.layers import InMemoryStar
from starhouse.plans.mart_updates import StoredMarts
from starhouse.sources import load_sources

ACCOUNT = "CustomerID long, PersonID long, StoreID long, TerritoryID long, AccountNumber string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_account_history_over_three_loads(spark, scratch):
    history = AccountHistory(spark, scratch)
    days = [dt.date(2024, 1, day) for day in (1, 2, 3)]
    same, changed, gone, back = (1, None, 5, None, "a"), (2, 1, None, 1, "b"), (3, 1, None, 1, "c"), (4, 1, None, 1, "d")
    loads = [
        [same, changed, gone, back, (None, 1, None, 1, "no key")],
        [same, (2, 1, None, 2, "b"), same],
        [same, (2, 1, None, 2, "b"), back],
    ]
    for day, load in zip(days, loads):
        for _ in range(2):
            history.load(spark.createDataFrame(load, ACCOUNT), day)
    one, two, three = days
    assert rows(history.current()) == sorted(
        [(*same, one, None), (*changed, one, two), (2, 1, None, 2, "b", two, None), (*gone, one, two),
         (*back, one, two), (*back, three, None)], key=repr,
    )


def test_second_load_of_a_day_replaces_the_first(spark, scratch):
    history = AccountHistory(spark, scratch)
    account, moved = (1, 1, None, 1, "a"), (1, 1, None, 2, "a")
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    for day, load in ((one, [account]), (two, [moved, (2, 1, None, 1, "b")]), (two, [account])):
        history.load(spark.createDataFrame(load, ACCOUNT), day)
    assert rows(history.current()) == [(*account, one, None)]


def test_stored_marts_equal_marts_built_at_once(spark, odd_dir, scratch):
    sources = dict(load_sources(spark, odd_dir))
    stored = StoredMarts(spark, scratch)
    # Odd orders come later, so late updates reach into old months.
    for part in (F.col("SalesOrderID") % 2 == 0, F.lit(True), F.lit(True)):
        stored.update(InMemoryStar(sources | {"order_header": sources["order_header"].where(part)}).gold)
    same_marts(stored, sources)


def same_marts(stored, sources):
    expected = InMemoryStar(sources).marts()
    for name, mart in stored.marts().items():
        assert rows(mart.select(*expected[name].columns)) == rows(expected[name]), name


@pytest.mark.parametrize("ids_given", [True, False])
def test_stored_marts_take_in_revised_orders_and_late_lines(spark, tiny_dir, scratch, ids_given):
    """Orders are made up from an extract: some change amount and date, some go, and lines come later."""
    sources = dict(load_sources(spark, tiny_dir))
    header, detail, number = sources["order_header"], sources["order_detail"], F.col("SalesOrderID")
    revised = number % 5 == 0
    changed = header.where(revised | (number % 7 == 0) | (number % 11 == 0)).select("SalesOrderID")
    early = sources | {"order_detail": detail.where((number % 11 != 0) | (F.col("SalesOrderDetailID") % 2 == 0))}
    late = sources | {"order_header": header.where(number % 7 != 0).withColumns({
        "TotalDue": F.when(revised, F.col("TotalDue") * 2).otherwise(F.col("TotalDue")).cast("decimal(19,4)"),
        "OrderDate": F.when(revised, F.expr("OrderDate - INTERVAL 100 DAYS")).otherwise(F.col("OrderDate")),
    })}
    stored = StoredMarts(spark, scratch)
    stored.update(InMemoryStar(early).gold)
    stored.update(InMemoryStar(late).gold, changed if ids_given else None)
    same_marts(stored, late)
    stored.update(InMemoryStar(sources).gold, changed if ids_given else None)
    same_marts(stored, sources)


def test_refreshing_a_target_replaces_it_and_no_other(spark, tiny_dir, odd_dir):
    first = rows(jobs.refresh_target(spark, tiny_dir, "one_test"))
    jobs.refresh_target(spark, odd_dir, "two_test")
    profit = spark.table("two_test_gold.profit").count()
    assert rows(jobs.refresh_target(spark, tiny_dir, "one_test")) == first
    assert spark.table("two_test_gold.profit").count() == profit
    assert spark.table("one_test_quality.silver_null_counts").where("table_name = 'factsales'").count() == 24


def test_tokens_are_keyed_hashes(spark, tiny_dir):
    """The secrets are made up."""
    keys = spark.createDataFrame([(7,), (None,), (-1,)], "id long")
    for secret in ("made up", "made up and long " * 9):
        found = [row[0] for row in keys.select(export.token("order", "id", secret)).collect()]
        key = secret.encode()
        assert found == [hmac.new(key, f"order:{x}".encode(), hashlib.sha256).hexdigest() for x in (7, "", -1)]
        explained = keys.select(export.token("order", "id", secret))._jdf.queryExecution().toString()
        pads = [bytes(byte ^ mask for byte in key[:16]) for mask in (0, 0x36, 0x5C)]
        assert not any(pad.hex() in explained.lower() or pad.decode("latin-1") in explained for pad in pads)
    lines = jobs.pseudonymised_sales_export(spark, tiny_dir, "made up")
    fact = jobs.clean_fact(spark, tiny_dir)
    per = lambda df, key: sorted(row[1] for row in df.groupBy(key).count().collect())
    assert per(lines, "CustomerToken") == per(fact, "CustomerKey")
    assert per(lines, "OrderToken") == per(fact, "SalesOrderID")


def test_survey_answers_that_cannot_be_read_are_null(spark):
    texts = [
        "<survey><ytd>1.5</ytd><income>many</income><education> High </education><homeOwner>1</homeOwner><cars></cars></survey> <other><children>3</children></other>",
        "<other/>", None, "",
    ]
    people = spark.createDataFrame(list(enumerate(texts)), "BusinessEntityID long, Demographics string")
    (row,) = surveys.survey_answers(people).collect()
    assert (float(row.survey_ytd), row.income, row.children, row.education, row.home_owner, row.cars) == (
        1.5, None, None, " High ", True, None,
    )


def test_people_with_one_name_and_other_middle_names_differ(spark, small_dir):
    """The names are made up."""
    people = spark.createDataFrame(
        [(1, "Ann", "K.", "Lee", None), (2, "ANN", "kim", "Lee", None), (3, "Ann", "B", "Lee", None),
         (4, "Bo", None, "Day", "Jr."), (5, "Bo", None, "Day", "Sr"), (6, "Cy", None, "Fox", None), (7, "Cy", "A", "Fóx", None)],
        "BusinessEntityID long, FirstName string, MiddleName string, LastName string, Suffix string",
    )
    src = load_sources(spark, small_dir)
    found = matching.person_duplicates(people, src["entity_address"], src["postal_address"])
    assert sorted((r.BusinessEntityID, r.cluster_id) for r in found.collect()) == [(1, 1), (2, 1), (6, 6), (7, 6)]


def test_people_without_an_initial_possibly_match_each_of_their_name(spark, small_dir):
    """The names are made up."""
    people = spark.createDataFrame(
        [(1, "Ann", None, "Lee", None), (2, "Ann", "K", "Lee", None), (3, "ann", "Kim", "Lee", None), (4, "Ann", "B", "Lee", None),
         (5, "Bo", "A", "Day", None), (6, "Bo", "A", "Day", "Jr."), (7, "Bo", "C", "Day", "Sr"), (8, "Bo", None, "Day", "Sr")],
        "BusinessEntityID long, FirstName string, MiddleName string, LastName string, Suffix string",
    )
    src = load_sources(spark, small_dir)
    found = matching.person_duplicates(people, src["entity_address"], src["postal_address"]).collect()
    assert sorted((r.BusinessEntityID, r.cluster_id, r.cluster_size, r.possible_cluster_ids) for r in found) == [
        (1, 1, 1, [2, 4]), (2, 2, 2, []), (3, 2, 2, []), (5, 5, 1, [6, 8]), (8, 8, 1, [5, 7]),
    ]
