"""Reports over accounts, records and name trees against plain replays of the decoded events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from nametrail.operators import lookalikes, tenure
from nametrail.plans import decoding, production, records, refresh
from nametrail.sources.extract import tracked_logs
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources

ZERO = "0x" + "00" * 20
DAY = 86_400
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _order(row):
    return row.block_timestamp, row.block_number, row.log_index


def _seconds(moment):
    return moment.replace(tzinfo=dt.timezone.utc).timestamp()


def _tenure(transfers, registered, renewed, migrated):
    """Held seconds, names now and last expiry per account, by replaying each name."""
    end, events = AS_OF.timestamp(), defaultdict(list)
    for row in transfers:
        events[row.token_id].append((_order(row), row.to_address, None))
    for row in [*registered, *migrated]:
        events[row.label_hash].append((_order(row), row.owner, row.expires))
    for row in renewed:
        events[row.label_hash].append((_order(row), None, row.expires))
    held, now = defaultdict(list), defaultdict(list)
    for name in events.keys() - {None}:
        holder = expires = None
        story = sorted((e for e in events[name] if _seconds(e[0][0]) <= end), key=lambda e: e[0])
        for n, (order, who, until) in enumerate(story):
            holder, expires = who or holder, expires if until is None else until
            start = _seconds(order[0])
            last = n + 1 == len(story)
            stop = end if last else _seconds(story[n + 1][0][0])
            if holder in (None, ZERO) or expires is None or expires <= start or (stop == start and not last):
                continue
            held[holder].append((start, min(stop, expires, end)))
            if last and expires > end:
                now[holder].append(expires)
    out = {}
    for who, spans in held.items():
        total, reached = 0, float("-inf")
        for start, stop in sorted(spans):
            total += max(0, stop - max(start, reached))
            reached = max(reached, stop)
        out[who] = (round(total / DAY, 6), len(now[who]), max(now[who], default=None))
    return out


def test_tenure_counts_overlaps_once(spark, sf001):
    events = [decoding.decode_base_transfer, decoding.decode_base_registered, decoding.decode_base_renewed, decoding.decode_name_migrated]
    expected = _tenure(*(query(spark, sf001).collect() for query in events))
    got = {row.account: (round(row.held_days, 6), row.names_now, row.held_until) for row in production.holder_tenure(spark, sf001).collect()}
    assert got == expected and len(got) > 20


def test_tenure_of_overlapping_names(spark):
    """Made-up holdings: names held from day 0 to 10, 5 to 20 and 30 to 31 give 21 days."""
    micros = DAY * tenure.MICROS
    rows = [("a", "x", 0, 10 * micros, 5, False), ("a", "y", 5 * micros, 20 * micros, 7, False), ("a", "z", 30 * micros, 31 * micros, 9, True), ("b", "z", 4, 4, 9, True)]
    held = spark.createDataFrame(rows, "account string, name string, held_from long, held_to long, expires long, last boolean")
    assert sorted(map(tuple, tenure.holder_tenure(held).collect())) == [("a", 21.0, 1, 9), ("b", 0.0, 1, 9)]


def test_registrations_are_reconciled(spark, sf001):
    sides = defaultdict(lambda: ([], []))
    for side, event, query in (
        (0, "registered", decoding.decode_base_registered), (0, "renewed", decoding.decode_base_renewed),
        (1, "registered", decoding.decode_controller_registered), (1, "renewed", decoding.decode_controller_renewed),
    ):
        for row in query(spark, sf001).where("label_hash is not null").collect():
            sides[row.transaction_hash, row.label_hash, event][side].append((row.log_index, row.expires))
    called = {row.transaction_hash: row.to_address for row in Sources(spark, sf001).transactions.collect()}
    expected = {}
    for key, both in sides.items():
        ours, theirs = (max(logs)[1] if logs else None for logs in both)
        status = "no price" if not both[1] else "no registrar event" if not both[0] else "matched" if ours == theirs else "expiry differs"
        expected[key] = (len(both[0]), len(both[1]), ours, theirs, called.get(key[0]), status)
    got = {tuple(row)[:3]: tuple(row)[3:] for row in production.reconcile_registrations(spark, sf001).collect()}
    assert got == expected and len({value[-1] for value in got.values()}) > 1


def test_adoption_equals_the_state_at_every_months_end(spark, sf001):
    month = lambda at: at.date().replace(day=1)
    events = []
    for row in decoding.decode_text_changed(spark, sf001).collect():
        if row.text_key and (row.version == "v3" or row.text_value is not None):
            events.append((_order(row), ("text", row.text_key), row, True))
    for row in decoding.decode_address_changed(spark, sf001).where("coin_type is not null").collect():
        events.append((_order(row), ("coin", str(row.coin_type)), row, row.new_address not in ("0x", ZERO)))
    for row in decoding.decode_contenthash_changed(spark, sf001).collect():
        events.append((_order(row), ("contenthash", ""), row, row.raw_contenthash is not None))
    for row in decoding.decode_addr_changed(spark, sf001).collect():
        events.append((_order(row), ("eth", ""), row, row.addr not in (None, ZERO)))
    events.sort(key=lambda event: event[0])
    logs = tracked_logs(Sources(spark, sf001).logs, Sources(spark, sf001).catalog, "resolver")
    first, last = (month(at) for at in logs.agg(F.min("block_timestamp"), F.max("block_timestamp")).first())
    holding, expected, at = defaultdict(set), {}, 0
    while first <= last:
        following = (first + dt.timedelta(days=32)).replace(day=1)
        while at < len(events) and events[at][0][0].date() < following:
            _, record, row, held = events[at]
            at += 1
            if row.node is not None:
                (holding[record].add if held else holding[record].discard)((row.node, row.contract_address))
        expected |= {(first, *record): len({node for node, _ in who}) for record, who in holding.items() if who}
        first = following
    got = {(row.month, row.kind, row.record_key): row.names for row in production.record_adoption(spark, sf001).collect()}
    assert got == expected and len(got) > 100


def _slips(label, alphabet):
    """All labels one slip away from ``label``."""
    cuts = [(label[:n], label[n:]) for n in range(len(label) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    made |= {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return made - {label}


def test_labels_one_slip_apart(spark):
    """Made-up labels over a small alphabet, with runs of one letter and a character outside the basic plane."""
    draw, alphabet = random.Random(3), "ab 🦊"
    labels = sorted({"".join(draw.choice(alphabet) for _ in range(draw.randrange(1, 7))) for _ in range(300)})
    frame = spark.createDataFrame([(label,) for label in labels], "label string")
    got = sorted(map(tuple, lookalikes.one_slip_apart(frame, frame).collect()))
    assert got == sorted((a, b) for a in labels for b in _slips(a, alphabet) & set(labels)) and got


def test_lookalikes_pay_somebody_else(spark):
    used = spark.createDataFrame([("A", "alice.eth"), ("A", "x.alice.eth"), ("A", ".eth"), ("B", "bob.eth\n")], "address string, name string")
    rows = [("1", "alcie.eth", "B"), ("2", "alices.eth", "B"), ("3", "alicia.eth", "B"), ("4", "alic.eth", "A"), ("5", "alice.eth", "B"), ("6", "alice.com", "B"), ("7", None, "B")]
    got = lookalikes.lookalike_names(used, spark.createDataFrame(rows, "node string, name string, addr string")).collect()
    assert {tuple(row) for row in got} == {("A", "alice.eth", "alcie.eth", "1", "B"), ("A", "alice.eth", "alices.eth", "2", "B")} and len(got) == 2


def test_changes_bring_a_copy_up_to_date(spark):
    schema = "node string, name string, addr string"
    warehouse = Warehouse.fresh(spark)
    before = {"same": ("s", None), "gone": ("g", "1"), "set": ("n", None), "both": ("b", "1"), "blank": (None, "1")}
    after = {"same": ("s", None), "set": ("n", "1"), "both": ("c", "2"), "blank": ("", "1"), "new": (None, None)}
    frame = lambda rows: spark.createDataFrame([(node, *values) for node, values in rows.items()], schema)
    warehouse.publish(frame(before), "resolutions")
    changes = refresh.publish_changes(warehouse, frame(after), "resolutions", "node").collect()
    assert {row.node: (row.change, row.changed_columns) for row in changes} == {
        "gone": ("removed", []), "set": ("changed", ["addr"]), "both": ("changed", ["name", "addr"]), "blank": ("changed", ["name"]), "new": ("added", []),
    }
    copy = {node: values for node, values in before.items() if node not in {row.node for row in changes}}
    copy |= {row.node: (row.name, row.addr) for row in changes if row.change != "removed"}
    assert copy == after == {row.node: tuple(row)[1:] for row in warehouse.read("resolutions").collect()}
    assert refresh.publish_changes(warehouse, frame(after), "resolutions", "node").isEmpty()
