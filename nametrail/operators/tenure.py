"""How long accounts have held registered names.

A name's holder and its expiry change through different events.  Between two
events both are fixed, so a name's history is a list of intervals with one
holder each, cut off at the expiry of the time.  An account's intervals overlap
where it holds several names; summing starts and ends along its time line counts
every moment once.  An account can hold a large part of all names, so this sum
runs over days first and inside each day on its own, like the histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators.history import SPAN_SECONDS, carried
from nametrail.session import checkpoint_root

MICROS = 1_000_000


def holdings(transfers: DataFrame, registered: DataFrame, renewed: DataFrame, migrated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Intervals up to ``as_of`` in which one account held one name before its expiry.

    ``held_from`` and ``held_to`` are in microseconds; ``expires`` is the expiry
    known in that interval and ``last`` tells whether it reaches beyond ``as_of``.
    """
    order = ["block_timestamp", "block_number", "log_index"]
    nobody, never = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    parts = [
        transfers.select(F.col("token_id").alias("name"), *order, F.col("to_address").alias("holder"), never.alias("expires")),
        registered.select(F.col("label_hash").alias("name"), *order, F.col("owner").alias("holder"), "expires"),
        renewed.select(F.col("label_hash").alias("name"), *order, nobody.alias("holder"), "expires"),
        migrated.select(F.col("label_hash").alias("name"), *order, F.col("owner").alias("holder"), "expires"),
    ]
    events = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    events = events.where(F.col("name").isNotNull() & (F.col("block_timestamp") <= F.lit(as_of)))

    def latest(column: str):
        known = F.when(F.col(column).isNotNull(), F.struct("block_number", "log_index"))
        return F.max_by(column, known).alias(column)

    checkpoint_root(events.sparkSession)
    times = events.groupBy("name", F.col("block_timestamp").alias("at")).agg(latest("holder"), latest("expires")).checkpoint(eager=True)
    placed = carried(times, ["name"], "at", "holder", "held_by").select("name", "at", "held_by", "expires").checkpoint(eager=True)
    placed = carried(placed, ["name"], "at", "expires", "until").select("name", "at", "held_by", "until").checkpoint(eager=True)
    ends = carried(placed, ["name"], "at", "at", "next", backwards=True, own=False)
    now = int(as_of.timestamp())
    expiry = F.least("until", F.lit(now)) * MICROS
    held = ends.where((F.col("held_by") != ZERO_ADDRESS) & (F.unix_seconds("at") < F.col("until")))
    return held.select(
        F.col("held_by").alias("account"),
        "name",
        F.unix_micros("at").alias("held_from"),
        F.least(F.unix_micros("next"), expiry).alias("held_to"),
        F.col("until").alias("expires"),
        (F.col("next").isNull() & (F.col("until") > now)).alias("last"),
    )


def holder_tenure(held: DataFrame) -> DataFrame:
    """Days with at least one name, names held at the end and their last expiry, for every account of ``held``."""
    checkpoint_root(held.sparkSession)
    held = held.checkpoint(eager=True)
    step = lambda at, change: held.select("account", F.col(at).alias("at"), F.lit(change).alias("change"))
    steps = step("held_from", 1).unionByName(step("held_to", -1)).groupBy("account", "at").agg(F.sum("change").alias("change"))
    steps = steps.withColumn("day", F.floor(F.col("at") / (SPAN_SECONDS * MICROS))).checkpoint(eager=True)
    by_day = Window.partitionBy("account").orderBy("day")
    days = steps.groupBy("account", "day").agg(F.sum("change").alias("total"), F.min("at").alias("first")).select(
        "account",
        "day",
        F.coalesce(F.sum("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(by_day).alias("following"),
    )
    in_day = Window.partitionBy("account", "day").orderBy("at")
    names = F.col("before") + F.sum("change").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    spans = steps.join(days, ["account", "day"]).select(
        "account", names.alias("names"), (F.coalesce(F.lead("at").over(in_day), "following") - F.col("at")).alias("micros")
    )
    total = spans.groupBy("account").agg(F.coalesce(F.sum(F.when(F.col("names") > 0, F.col("micros"))), F.lit(0)).alias("micros"))
    now = held.groupBy("account").agg(F.count_if("last").alias("names_now"), F.max(F.when(F.col("last"), F.col("expires"))).alias("held_until"))
    return total.join(now, "account").select(
        "account", (F.col("micros") / (SPAN_SECONDS * MICROS)).alias("held_days"), "names_now", "held_until"
    )
