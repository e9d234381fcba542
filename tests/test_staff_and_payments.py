"""Department tenure and payment mix against plain Python over the same rows."""

from collections import defaultdict
from datetime import timedelta

import pytest

from starhouse import jobs
from starhouse.sources import load_sources


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tenure_counts_each_day_once(spark, request, folder):
    source = request.getfixturevalue(folder)
    src = load_sources(spark, source)
    today = max(r.OrderDate for r in src["order_header"].select("OrderDate").collect()).date()
    days, names = defaultdict(set), {}
    for r in src["department_history"].collect():
        key = r.BusinessEntityID, r.DepartmentID
        span = ((r.EndDate or today) - r.StartDate).days + 1
        days[key] |= {r.StartDate + timedelta(days=i) for i in range(span)}
        names[key] = max(names.get(key, (r.StartDate, r.ShiftID, r.DepartmentName)), (r.StartDate, r.ShiftID, r.DepartmentName))
    got = {(r.BusinessEntityID, r.DepartmentID): (r.DepartmentName, r.days) for r in jobs.employee_department_tenure(spark, source).collect()}
    assert got == {key: (names[key][2], len(found)) for key, found in days.items()}


def test_payment_mix_covers_every_order(spark, odd_dir):
    expected = defaultdict(lambda: [0, 0])
    for r in load_sources(spark, odd_dir)["order_header"].collect():
        mix = expected[r.OrderDate.date().replace(day=1), r.OnlineOrderFlag, r.PurchaseOrderNumber is not None]
        mix[0] += 1
        mix[1] += r.TotalDue
    got = jobs.customer_payment_mix(spark, odd_dir).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == expected
