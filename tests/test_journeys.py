"""Customer histories, sessions and cohorts against plain Python over the clean tables."""

from collections import Counter, defaultdict
from datetime import timedelta

from tessellake.plans import journeys
from tessellake.plans.lake import silver_orders, silver_visits
from tessellake.sources.tables import read_table


def visits_by_customer(spark, root):
    found = defaultdict(list)
    for r in silver_visits(spark, root).filter("customer_id is not null").collect():
        found[r.customer_id].append((r.ts, r.path))
    return {c: sorted(v) for c, v in found.items()}


def test_visit_sessions(spark, sf0001):
    want = set()
    for customer, visits in visits_by_customer(spark, sf0001).items():
        runs = []
        for ts, path in visits:
            if not runs or ts - runs[-1][-1][0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append((ts, path))
        want |= {(customer, r[0][0], r[-1][0], len(r), len({p for _, p in r}), r[0][1], min(p for t, p in r if t == r[-1][0])) for r in runs}
    assert want and set(map(tuple, journeys.visit_sessions(spark, sf0001).collect())) == want


def test_order_last_visit(spark, sf0001):
    visits = visits_by_customer(spark, sf0001)
    rows = journeys.order_last_visit(spark, sf0001).collect()
    assert sorted(r.order_id for r in rows) == sorted(r.order_id for r in silver_orders(spark, sf0001).collect())
    assert any(r.visit_ts for r in rows) and not all(r.visit_ts for r in rows)
    for r in rows:
        before = [v for v in visits.get(r.customer_id, []) if v[0] <= r.order_ts]
        last = max((t for t, _ in before), default=None)
        assert (r.visit_ts, r.visit_path) == (last, min((p for t, p in before if t == last), default=None))
        assert r.seconds_since_visit == (None if last is None else (r.order_ts - last) // timedelta(seconds=1))


def test_customer_history(spark, sf0001):
    landings = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, sf0001, "shop_customers").filter("customer_id is not null").collect():
        landings[r.customer_id][r.landed_at].append([r[c] for c in journeys.TRACKED])
    want = []
    for customer, times in landings.items():
        versions = []
        for at in sorted(times):
            merged = tuple(max((v for v in values if v is not None), default=None) for values in zip(*times[at], strict=True))
            if not versions or versions[-1][1] != merged:
                versions.append((at, merged))
        ends = [v[0] for v in versions[1:]] + [None]
        want += [(customer, i, *merged, at, end, end is None) for i, ((at, merged), end) in enumerate(zip(versions, ends, strict=True), 1)]
    for _ in range(2):  # the same landings again change nothing
        found = journeys.customer_history(spark, sf0001).collect()
        assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, want))


def test_customer_retention_cohorts(spark, sf0001):
    months = defaultdict(set)
    for r in silver_orders(spark, sf0001).collect():
        months[r.customer_id].add(r.order_ts.year * 12 + r.order_ts.month - 1)
    last = max(max(m) for m in months.values())
    sizes = Counter(min(m) for m in months.values())
    want = {(first, later - first): (n, sum(later in m for m in months.values() if min(m) == first))
            for first, n in sizes.items() for later in range(first, last + 1)}
    found = journeys.customer_retention_cohorts(spark, sf0001).collect()
    assert {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since): (r.customers, r.active) for r in found} == want
    assert len(found) == len(want) and all(r.cohort_month.day == 1 and r.retention == r.active / r.customers for r in found)
