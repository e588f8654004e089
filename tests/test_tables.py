"""State, name tree, production tables and pricing on made-up logs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from nametrail.functions import contenthash
from nametrail.operators import decode, registrations, tables
from nametrail.operators.asof import asof_join
from nametrail.sources.extract import set_name_calls, tracked_logs

ZERO = "0x" + "00" * 20
ROOT = "0x" + "00" * 32


def test_content_hash_classes(spark):
    df = spark.createDataFrame([("e401aabb",), ("bc03616263",), ("7f00",), ("abc",), ("e30101701220" + "00" * 32,)], "raw_contenthash string")
    got = {r.raw_contenthash: (r.codec, r.decoded_type, r.content_type) for r in tables.classify_contenthashes(df).collect()}
    assert got["e401aabb"] == ("e4", "swarm", "swarm")
    assert got["bc03616263"] == ("1bc", "onion", "onion")
    assert got["7f00"] == ("7f", "unknown_7f", None)
    assert got["abc"][0] is None
    assert contenthash.render("e401aabb") == ("aabb", "swarm")
    assert contenthash.render("bc03616263") == ("abc", "onion")
    assert contenthash.render("7f00") == ("0x7f00", "unknown_7f")


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2021, 1, 1)
    ticks = []
    for i in range(400):
        ts = base + dt.timedelta(seconds=rng.randrange(0, 5 * 86400))
        ticks.append((rng.randrange(10**6), ts, rng.randrange(300, 310), float(i)))
    ticks.append((1, ticks[0][1], 999, -1.0))  # same second as another tick, higher order
    events = []
    for i in range(600):
        ts = base + dt.timedelta(seconds=rng.randrange(-3600, 6 * 86400))
        events.append((f"tx{i}", i, ts))
    events.append(("same", 0, ticks[0][1]))  # an event at a tick's exact second
    tick_df = spark.createDataFrame(ticks, "block_number bigint, block_timestamp timestamp, log_index bigint, eth_usd double")
    ev_df = spark.createDataFrame(events, "transaction_hash string, log_index bigint, event_timestamp timestamp")
    got = asof_join(ev_df, tick_df, "event_timestamp", ["transaction_hash", "log_index"], "block_timestamp",
                    ["block_number", "log_index"], ["eth_usd"], bucket_seconds=3600, rows_per_shard=7)
    result = {(r.transaction_hash, r.log_index): r.eth_usd for r in got.collect()}
    for tx, li, ts in events:
        before = [t for t in ticks if t[1] <= ts]
        want = max(before, key=lambda t: (t[1], t[0], t[2]))[3] if before else None
        assert result[(tx, li)] == want, (tx, li)


def test_pricing_examples(spark):
    start = dt.datetime(2021, 1, 1)
    end = start + dt.timedelta(days=1461)
    rows = [
        ("0xa", "abcd", "registered", start, start, end, 0.5, None, None, "t1", 1),
        ("0xb", "abcd", "registered", start, start, end, 0.5, None, None, "t2", 1),
        ("0xc", "xyz", "registered", start, start, end, 1.01, 0.01, 1.0, "t3", 1),
        ("0xd", "xyz", "renewed", start, start, end, 0.2, 0.2, 0.0, "t4", 1),
    ]
    schema = ("labelhash string, label string, event string, event_timestamp timestamp, start_time timestamp, "
              "end_time timestamp, cost double, base_cost double, premium double, transaction_hash string, log_index bigint")
    timeline = spark.createDataFrame(rows, schema)
    rates = {"t1": 2000.0, "t2": None, "t3": 2000.0, "t4": 2000.0}
    priced = timeline.withColumn("eth_usd_rate", F.try_element_at(F.create_map(
        *[x for k, v in rates.items() for x in (F.lit(k), F.lit(v).cast("double"))]), F.col("transaction_hash")))
    got = {r.transaction_hash: r for r in registrations.registration_periods(priced).collect()}
    t1 = got["t1"]
    assert t1.duration_years == 4.0 and t1.base_cost_usd == 640.0
    assert abs(t1.premium - 0.18) < 1e-12 and abs(t1.premium_usd - 360.0) < 1e-9
    assert got["t2"].premium is None and got["t2"].premium_usd is None
    assert got["t3"].premium == 1.0 and got["t4"].premium == 0.0


def test_grace_period_boundary(spark):
    end = dt.datetime(2024, 1, 1)
    periods = spark.createDataFrame([("0xa", "abc", end)], "labelhash string, label string, end_time timestamp")
    as_of = end + dt.timedelta(days=90)
    assert registrations.active_names(periods, as_of.replace(tzinfo=dt.timezone.utc)).count() == 0
    earlier = (as_of - dt.timedelta(seconds=1)).replace(tzinfo=dt.timezone.utc)
    assert [r.name for r in registrations.active_names(periods, earlier).collect()] == ["abc.eth"]
