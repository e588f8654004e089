"""Backward as-of join: for each event, the latest tick at or before its time.

Spark has no as-of join, and a window over the whole union of events and
ticks would run in a single task.  Here time is cut into buckets
(``bucket_seconds``):

1. Per bucket, the closing tick (the greatest by time and order) is found
   with a grouped ``max`` that combines map-side.
2. Over the small table of buckets (one row per bucket that holds events or
   ticks, so its size is bounded by the covered time span, not by data
   volume) the closing tick is carried forward, giving each bucket its
   opening tick.
3. Inside a bucket, events and that bucket's ticks are unioned and a running
   ``last(ignorenulls)`` window gives each event the latest tick so far,
   falling back to the opening tick.

A bucket may be hot (one burst can hold a third of all events), so events of
a bucket are spread over ``ceil(events / rows_per_shard)`` shards by a hash
of their key, and only that bucket's ticks are copied into each shard.  Every
window partition therefore holds at most ``rows_per_shard`` events plus one
bucket of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    events: DataFrame,
    ticks: DataFrame,
    event_time: str,
    event_keys: list[str],
    tick_time: str,
    tick_order: list[str],
    tick_values: list[str],
    bucket_seconds: int = 3600,
    rows_per_shard: int = 1_000_000,
) -> DataFrame:
    """Events with ``tick_values`` of the latest tick whose time is at or before theirs.

    Ties in time are broken by ``tick_order`` (greatest wins).  Events before
    the first tick get nulls.  Returns the event columns plus ``tick_values``.
    """
    def bucket(col: str):
        return F.floor(F.unix_seconds(F.col(col)) / F.lit(bucket_seconds))

    tick_fields = [tick_time, *tick_order, *[v for v in tick_values if v not in (tick_time, *tick_order)]]
    tick_struct = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(tick_fields)])
    tk = ticks.where(F.col(tick_time).isNotNull()).select(bucket(tick_time).alias("_bucket"), tick_struct.alias("_tick"))
    ev = events.withColumn("_bucket", bucket(event_time))

    closing = tk.groupBy("_bucket").agg(F.max("_tick").alias("_close"))
    counts = ev.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_events"))
    carried = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        counts.join(closing, "_bucket", "full")
        .withColumn("_open", F.last("_close", ignorenulls=True).over(carried))
        .where(F.col("_events").isNotNull())
        .select(
            "_bucket",
            "_open",
            F.greatest(F.lit(1), F.ceil(F.col("_events") / F.lit(rows_per_shard))).cast("int").alias("_shards"),
        )
    )
    ev_side = ev.join(buckets, "_bucket").select(
        "*",
        F.pmod(F.xxhash64(*[F.col(k) for k in event_keys]), F.col("_shards")).cast("int").alias("_shard"),
        F.col(event_time).alias("_time"),
        F.lit(1).alias("_is_event"),
        F.lit(None).cast(tk.schema["_tick"].dataType).alias("_tick"),
    )
    tk_side = tk.join(buckets.select("_bucket", "_shards"), "_bucket").select(
        "_bucket",
        F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard"),
        F.col("_tick._k0").alias("_time"),
        F.lit(0).alias("_is_event"),
        "_tick",
    )
    union = ev_side.unionByName(tk_side, allowMissingColumns=True)
    running = Window.partitionBy("_bucket", "_shard").orderBy(
        "_time", "_is_event", *[F.col(f"_tick._k{i + 1}") for i in range(len(tick_order))]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.coalesce(F.last("_tick", ignorenulls=True).over(running), F.col("_open"))
    matched = union.withColumn("_match", latest).where(F.col("_is_event") == 1)
    index = {c: i for i, c in enumerate(tick_fields)}
    return matched.select(
        *[F.col(c) for c in events.columns],
        *[F.col(f"_match._k{index[v]}").alias(v) for v in tick_values],
    )
