"""Resolution history, label recovery, catalog coverage, cohorts and holders against plain replays."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from nametrail.operators import history, registrations, state
from nametrail.plans import decoding, production, records
from nametrail.plans.production import Production
from nametrail.plans.records import Decoded
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources

ZERO = "0x" + "00" * 20
START = dt.datetime(2020, 1, 1)
SWITCH = "node string, resolver string, block_timestamp timestamp, block_number long, log_index long"
WRITE = "node string, contract_address string, addr string, block_timestamp timestamp, block_number long, log_index long"


def _replay(switches, writes):
    """Periods of every node, by replaying its events one after the other."""
    times = defaultdict(lambda: defaultdict(list))
    for node, resolver, at, *order in switches:
        times[node][at].append((order, None, resolver))
    for node, source, addr, at, *order in writes:
        times[node][at].append((order, source, addr))
    periods = []
    for node in times.keys() - {None}:
        resolver, held, before, start = None, {}, None, None
        for at in sorted(times[node]):
            for _, source, value in sorted(times[node][at], key=lambda event: event[0]):
                if source is None:
                    resolver = value
                else:
                    held[source] = value
            addr = held.get(resolver)
            now = (resolver, addr) if resolver not in (None, ZERO) and addr not in (None, ZERO) else None
            if now != before:
                if before:
                    periods.append((node, start, at, *before))
                before, start = now, at
        if before:
            periods.append((node, start, None, *before))
    return sorted(periods, key=str)


def _history(switches, writes):
    return sorted(map(tuple, history.resolution_history(switches, writes).collect()), key=str)


def test_history_follows_switches_back_to_old_resolvers(spark):
    """Made-up events: few resolvers and addresses, many ties in time, one node with most events."""
    draw = random.Random(4)
    moment = lambda: (START + dt.timedelta(hours=6 * draw.randrange(400)), draw.randrange(3), draw.randrange(10**9))
    node = lambda: draw.choice(["a"] * 6 + ["b", "c", "d", None])
    switches = [(node(), draw.choice(["r1", "r2", "r3", ZERO, None]), *moment()) for _ in range(150)]
    writes = [(node(), draw.choice(["r1", "r2", "r3"]), draw.choice(["x", "x", "y", ZERO, None]), *moment()) for _ in range(600)]
    expected = _replay(switches, writes)
    assert len(expected) > 50
    repeated = [*switches, *switches[:30]], [*writes[::-1], *writes[:50]]
    assert _history(spark.createDataFrame(repeated[0], SWITCH), spark.createDataFrame(repeated[1], WRITE)) == expected


def test_history_of_the_stored_logs(spark, sf001):
    d = Decoded(spark, sf001)
    switches = d.event(decoding.decode.new_resolver).select("node", "resolver", "block_timestamp", "block_number", "log_index")
    writes = d.event(decoding.decode.addr_changed)
    writes = writes.select("node", "contract_address", "addr", "block_timestamp", "block_number", "log_index")
    got = sorted(map(tuple, records.resolution_history(spark, sf001).collect()), key=str)
    assert got == _replay(map(tuple, switches.collect()), map(tuple, writes.collect())) and got


def test_coverage_agrees_with_what_the_decoder_reads(spark, sf001):
    warehouse = Warehouse.fresh(spark)
    report = decoding.report_coverage(warehouse, Sources(spark, sf001)).collect()
    held = warehouse.read("quarantine")
    logs = decoding.tracked_logs(Sources(spark, sf001).logs, Sources(spark, sf001).catalog).dropDuplicates(["transaction_hash", "log_index"])
    assert sum(row.logs for row in report) == logs.count()
    assert sum(row.logs - row.complete for row in report) == held.count()
    assert {row.reason for row in held.select("reason").distinct().collect()} == {"unknown event", "unreadable parameters"}
    # Every parameter of a complete log has a value.
    decoded = decoding.decode_all_events(spark, sf001)
    whole = decoded.where(~F.exists(F.map_values("params"), lambda value: value.isNull()))
    whole = whole.groupBy("contract_address", "event_name", "signature").count().collect()
    topics = {s.signature: s.topic0 for s in Sources(spark, sf001).catalog.signatures}
    expected = {(row.contract_address, topics[row.signature], row.event_name): row["count"] for row in whole}
    got = {(row.contract_address, row.topic0, row.event_name): row.complete for row in report if row.complete}
    assert got == expected


def _years_later(start, years):
    day = 28 if (start.month, start.day) == (2, 29) else start.day
    return start.replace(year=start.year + years, day=day) + dt.timedelta(days=90)


def _cohorts(events, as_of):
    names, held = Counter(), Counter()
    firsts = {}
    for label, start, _ in events:
        if label and start and start <= as_of:
            firsts[label] = min(start, firsts.get(label, start))
    for label, first in firsts.items():
        n = 1
        while (check := _years_later(first, n)) <= as_of:
            key = (first.date().replace(day=1), n)
            names[key] += 1
            held[key] += any(l == label and s and e and s <= as_of and s <= check < e for l, s, e in events)
            n += 1
    return {key: (count, held[key], held[key] / count) for key, count in names.items()}


def test_cohorts_count_late_renewals_and_new_owners(spark):
    """Made-up names: a leap day, a lapse with a new registration, an open end and an exact end."""
    day = lambda *parts: dt.datetime(*parts)
    leap = day(2020, 2, 29, 12)
    events = [
        ("leap", leap, day(2021, 2, 28, 12)), ("leap", day(2021, 5, 29, 12), day(2022, 5, 29, 12)),
        ("lapsed", day(2020, 2, 3), day(2021, 2, 3)), ("lapsed", day(2022, 1, 1), day(2023, 1, 1)),
        ("open", day(2020, 2, 5), None), (None, day(2020, 2, 5), day(2029, 1, 1)),
        ("late", day(2024, 12, 1), day(2029, 1, 1)), ("next", day(2030, 1, 1), day(2031, 1, 1)),
    ]
    as_of = day(2025, 1, 1)
    frame = spark.createDataFrame(events, "labelhash string, start_time timestamp, end_time timestamp")
    found = registrations.renewal_cohorts(frame, as_of.replace(tzinfo=dt.timezone.utc)).collect()
    got = {(row.cohort_month, row.years): (row.names, row.registered, row.retention) for row in found}
    assert got == _cohorts(events, as_of)
    assert got[dt.date(2020, 2, 1), 1][:2] == (3, 1)


def test_cohorts_of_the_stored_logs(spark, sf001):
    timeline = production.registration_events_timeline(spark, sf001).select("labelhash", "start_time", "end_time").collect()
    got = {(row.cohort_month, row.years): tuple(row)[2:] for row in production.renewal_cohorts(spark, sf001).collect()}
    assert got == _cohorts([tuple(row) for row in timeline], dt.datetime(2025, 1, 1)) and got


def test_holders_are_the_last_recipients_in_the_same_wrapper(spark):
    at = lambda n: (START + dt.timedelta(days=n), n, 0)
    moves = "contract_address string, token_id string, to_address string, block_timestamp timestamp, block_number long, log_index long"
    single = [("w1", "n1", "a", *at(1)), ("w2", "n1", "z", *at(9)), ("w1", "n2", ZERO, *at(3)), ("w1", "n2", "b", *at(2)), ("w1", None, "q", *at(8))]
    batch = [("w1", ["n1", "n9"], "b", *at(5)), ("w1", ["n1"], None, *at(7)), ("w1", None, "c", *at(8))]
    registry = [("n1", "alice.eth", "w1"), ("n2", "bob.eth", "w1"), ("n3", "carol.eth", "w1"), ("n4", "dan.eth", "d"), ("n5", None, None)]
    got = state.name_holders(
        spark.createDataFrame(registry, "node string, name string, owner string"),
        spark.createDataFrame(single, moves),
        spark.createDataFrame(batch, moves.replace("token_id string", "token_ids array<string>")),
        ["w1", "w2"],
    )
    assert {row.node: (row.holder, row.is_wrapped) for row in got.collect()} == {
        "n1": ("b", True), "n2": (ZERO, True), "n3": (None, True), "n4": ("d", False), "n5": (None, False),
    }
