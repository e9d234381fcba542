"""Shipment alerts over made-up events that arrive in any batches."""

import datetime as dt
import os
import random

import pytest

from starhouse.streaming.shipments import read_alerts, start_shipment_alerts

EVENT = "SalesOrderID long, CustomerID long, placed_at timestamp_ntz, due_at timestamp_ntz, shipped_at timestamp_ntz"


def day(number):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=number)


class Alerts:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def after(self, events):
        """The alerts once ``events`` have arrived, from a stream that starts anew."""
        arrived = os.path.join(self.folder, "events")
        self.spark.createDataFrame(events, EVENT).coalesce(1).write.mode("append").parquet(arrived)
        return self.run()

    def run(self):
        stream = self.spark.readStream.schema(EVENT).parquet(os.path.join(self.folder, "events"))
        out = os.path.join(self.folder, "out")
        start_shipment_alerts(stream, out, os.path.join(self.folder, "checkpoint")).awaitTermination()
        return sorted((row.SalesOrderID, row.CustomerID, row.alert_at, row.shipped_at) for row in read_alerts(self.spark, out).collect())


def order(number, placed, due):
    return number, 7, day(placed), day(due), None


def shipment(number, shipped):
    return number, 7, None, None, day(shipped)


def test_alerts_follow_the_stream_time(spark, scratch):
    alerts = Alerts(spark, scratch)
    assert alerts.after([order(1, 0, 5), order(2, 0, 5), order(3, 1, 5), shipment(4, 5), (None, 1, day(90), day(91), None)]) == []
    # Nothing more comes about the first orders, but another order moves the time past their due date.
    assert alerts.after([order(5, 6, 20)]) == [(n, 7, day(5), None) for n in (1, 2, 3)]
    # One ships late, one turns out to have shipped in time, and an order arrives after its timely shipment.
    assert alerts.after([shipment(1, 8), shipment(2, 5), order(4, 0, 5)]) == [(1, 7, day(5), day(8)), (3, 7, day(5), None)]
    # The last batch is replayed after a stop before its commit.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(scratch, "checkpoint", "commits", name))
    assert alerts.run() == [(1, 7, day(5), day(8)), (3, 7, day(5), None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_the_batches(spark, scratch, seed):
    draw = random.Random(seed)
    orders = {n: (draw.randint(0, 30), draw.randint(5, 40), draw.choice([None, draw.randint(5, 45)])) for n in range(60)}
    events = [order(n, placed, due) for n, (placed, due, _) in orders.items()]
    events += [shipment(n, shipped) for n, (*_, shipped) in orders.items() if shipped is not None]
    draw.shuffle(events)
    latest = max(x for placed, _, shipped in orders.values() for x in (placed, shipped or 0))
    expected = [
        (n, 7, day(due), None if shipped is None else day(shipped))
        for n, (_, due, shipped) in orders.items() if due < latest and (shipped is None or shipped > due)
    ]
    alerts = Alerts(spark, scratch)
    for at in range(0, len(events), 40):
        found = alerts.after(events[at : at + 40])
    assert found == expected
