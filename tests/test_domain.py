"""Revenue by month against a pandas re-aggregation; wrapped-name state on made-up logs."""

from __future__ import annotations

import math

from nametrail.operators import decode, registrations, state
from nametrail.plans.production import Production
from nametrail.sources.extract import tracked_logs


def test_revenue_by_month_matches_pandas(spark, sf001):
    periods = Production(spark, sf001).periods.cache()
    got = {(r.month, r.event): r for r in registrations.revenue_by_month(periods).collect()}
    pdf = periods.toPandas()
    pdf["month"] = pdf["event_timestamp"].dt.to_period("M").dt.to_timestamp().dt.date
    pdf["cost_usd"] = pdf["cost"] * pdf["eth_usd_rate"]
    for (month, event), grp in pdf.groupby(["month", "event"]):
        r = got.pop((month, event))
        assert r.events == len(grp) and r.names == grp["labelhash"].nunique()
        assert math.isclose(r.cost_eth or 0.0, grp["cost"].sum(), rel_tol=1e-9, abs_tol=1e-12)
        want_usd = grp["cost_usd"].sum(min_count=1)
        assert (r.cost_usd is None and math.isnan(want_usd)) or math.isclose(r.cost_usd, want_usd, rel_tol=1e-9)
        assert r.priced_events == grp["eth_usd_rate"].notna().sum()
    assert not got
    periods.unpersist()


def test_name_lifecycle_status(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [
        ("0xa", "abc", "registered", t, t + dt.timedelta(days=365), 1),
        ("0xa", "abc", "renewed", t + dt.timedelta(days=300), t + dt.timedelta(days=730), 2),
        ("0xb", "zz", "migrated", t, t + dt.timedelta(days=10), 1),
        ("0xc", None, "registered", t, None, 1),
    ]
    periods = spark.createDataFrame(rows, "labelhash string, label string, event string, event_timestamp timestamp, "
                                          "end_time timestamp, log_index bigint")
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    got = {r.labelhash: r for r in registrations.name_lifecycle(periods, as_of).collect()}
    assert (got["0xa"].registrations, got["0xa"].renewals, got["0xa"].status) == (1, 1, "active")
    assert got["0xb"].status == "expired" and got["0xb"].first_registered is None
    assert got["0xc"].status is None


def test_name_lapses_against_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(3)
    rows = []
    base = dt.datetime(2020, 1, 1)
    for h in range(20):
        for i in range(rng.randrange(1, 12)):
            start = base + dt.timedelta(days=rng.randrange(0, 2000), seconds=rng.randrange(86400))
            end = start + dt.timedelta(days=rng.choice([30, 200, 365, 700]))
            rows.append((f"0x{h:02d}", "n", rng.choice(["registered", "renewed"]), start, end, f"t{h}-{i}", i))
    periods = spark.createDataFrame(rows, "labelhash string, label string, event string, event_timestamp timestamp, "
                                          "end_time timestamp, transaction_hash string, log_index bigint")
    got = {(r.transaction_hash, r.log_index) for r in registrations.name_lapses(periods).collect()}
    want = set()
    for r in rows:
        earlier = [o[4] for o in rows if o[0] == r[0] and (o[3], o[6]) < (r[3], r[6])]
        if r[2] == "registered" and earlier and r[3] > max(earlier) + dt.timedelta(days=90):
            want.add((r[5], r[6]))
    assert got == want and want
