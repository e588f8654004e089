"""Histories: what held at which time, from interleaved event streams.

A node resolves through two streams: its registry entry names a resolver, and
every resolver keeps addresses of its own.  What the node resolved to at a
moment is the latest address of the resolver it had then, even if that address
was written before the node switched to it.

Carrying the latest value along a node's events is a running window.  One
popular name holds a large part of all events, so no window here spans a whole
key: events are cut into days, the value at the end of each day is carried
over the days (one small row each), and inside a day only its own events are
sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.session import checkpoint_root

SPAN_SECONDS = 86_400


def carried(rows: DataFrame, keys: list[str], at: str, column: str, name: str, backwards: bool = False, own: bool = True) -> DataFrame:
    """Add ``name``: the nearest non-null ``column`` among rows of the same ``keys``.

    It looks at rows up to each row's time ``at``, or from it on with
    ``backwards``; the row itself counts unless ``own`` is off.  ``rows`` holds
    one row per key and time, and is read twice.
    """
    order = F.desc if backwards else F.asc
    nearest = F.min_by if backwards else F.max_by
    dealt = rows.withColumn("_span", F.floor(F.unix_seconds(at) / SPAN_SECONDS))
    earlier = Window.partitionBy(*keys).orderBy(order("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = dealt.groupBy(*keys, "_span").agg(nearest(column, F.when(F.col(column).isNotNull(), F.col(at))).alias("_end"))
    spans = spans.select(*keys, "_span", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    within = Window.partitionBy(*keys, "_span").orderBy(order(at)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    return (
        dealt.join(spans, [*keys, "_span"])
        .withColumn(name, F.coalesce(F.last(column, ignorenulls=True).over(within), "_carry"))
        .drop("_span", "_carry")
    )


def _latest_at(events: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The last value written per key and time, as a one-field struct: a cleared value is not a missing one."""
    order = F.struct("block_number", "log_index")
    return events.groupBy(*keys, F.col("block_timestamp").alias("at")).agg(F.max_by(F.struct(F.col(column).alias("value")), order).alias(column))


def resolution_history(new_resolver: DataFrame, addr_changed: DataFrame) -> DataFrame:
    """Periods in which a node resolved to one address through one resolver.

    ``valid_from`` is inclusive and ``valid_to`` exclusive, null for a period
    that lasts.  Nothing is resolved while the resolver or the address is
    absent, unreadable or zero.  Of several writes at one time the last counts,
    and a write that changes nothing starts no new period.
    """
    checkpoint_root(new_resolver.sparkSession)
    switches = _latest_at(new_resolver.where(F.col("node").isNotNull()), ["node"], "resolver")
    writes = _latest_at(
        addr_changed.where(F.col("node").isNotNull()).withColumnRenamed("contract_address", "source"), ["node", "source"], "addr"
    ).checkpoint(eager=True)

    # Every time at which a node's resolution can change, with the resolver it has from then on.
    times = switches.unionByName(writes.select("node", "at"), allowMissingColumns=True)
    times = times.groupBy("node", "at").agg(F.first("resolver", ignorenulls=True).alias("resolver")).checkpoint(eager=True)
    placed = carried(times, ["node"], "at", "resolver", "current").select("node", "at", F.col("current.value").alias("source"))

    # Beside that resolver's own writes, each time finds the address it holds.
    asked = placed.where(F.col("source").isNotNull()).withColumn("asked", F.lit(True))
    both = asked.unionByName(writes, allowMissingColumns=True).groupBy("node", "source", "at")
    both = both.agg(F.first("addr", ignorenulls=True).alias("addr"), F.max("asked").alias("asked")).checkpoint(eager=True)
    found = carried(both, ["node", "source"], "at", "addr", "latest").where("asked")
    addr = F.col("latest.value")
    resolved = (F.col("source") != ZERO_ADDRESS) & addr.isNotNull() & (addr != ZERO_ADDRESS)
    # A time without a resolver resolves to nothing, too.
    nothing = F.struct(F.lit("").alias("resolver"), F.lit("").alias("addr"))
    state = F.when(resolved, F.struct(F.col("source").alias("resolver"), addr.alias("addr"))).otherwise(nothing)
    states = placed.where(F.col("source").isNull()).select("node", "at", nothing.alias("state"))
    states = states.unionByName(found.select("node", "at", state.alias("state"))).checkpoint(eager=True)

    before = carried(states, ["node"], "at", "state", "previous", own=False)
    changes = before.where(F.col("state") != F.coalesce("previous", nothing)).select("node", "at", "state")
    ends = carried(changes.checkpoint(eager=True), ["node"], "at", "at", "valid_to", backwards=True, own=False)
    return ends.where(F.col("state") != nothing).select("node", F.col("at").alias("valid_from"), "valid_to", "state.*")
