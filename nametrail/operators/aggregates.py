"""Activity summaries and lookups over per-record tables.

Activity is a grouped count, min, max and distinct set.  Spark combines
each group map-side before the shuffle, so a node with millions of events
(the popular name) costs one partial row per task, not one task with all of
its rows.  The distinct event types are taken from ``size(collect_set)``
rather than a second distinct aggregate, which would split the plan into an
expand-and-aggregate pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nametrail.sources.catalog import Catalog
from nametrail.sources.extract import distinct_logs, with_topic0

# resolver events counted as activity of a record (VersionChanged is not)
ACTIVITY_EVENTS = (
    "ABIChanged",
    "AddrChanged",
    "AddressChanged",
    "AuthorisationChanged",
    "ContenthashChanged",
    "InterfaceChanged",
    "NameChanged",
    "PubkeyChanged",
    "TextChanged",
)


def _activity(events: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    grouped = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
        F.min("block_timestamp").alias("first_event"),
        F.max("block_timestamp").alias("last_event"),
        *extra,
    )
    days = F.floor(
        (F.unix_micros(F.col("last_event")) - F.unix_micros(F.col("first_event"))) / F.lit(86_400_000_000)
    ).cast("bigint")
    return (
        grouped.withColumn("event_type_count", F.size("event_types"))
        .withColumn("active_days", days)
        .withColumn(
            "events_per_day",
            F.when(F.col("active_days") == 0, F.col("total_events").cast("double")).otherwise(
                F.col("total_events") / F.col("active_days")
            ),
        )
    )


def resolver_activity(tracked: DataFrame, catalog: Catalog) -> DataFrame:
    """Per (resolver, node): events, types, first and last change, and rate."""
    sigs = [s for s in catalog.events_of("resolver") if s.event_name in ACTIVITY_EVENTS]
    pairs = []
    for s in sigs:
        pairs += [F.lit(s.topic0), F.lit(s.event_name)]
    topic0 = F.get(F.col("topics"), 0)
    rows = with_topic0(tracked.where(F.col("family") == "resolver"), [s.topic0 for s in sigs])
    events = distinct_logs(rows).select(
        F.col("address"),
        F.get(F.col("topics"), 1).alias("node"),
        F.try_element_at(F.create_map(*pairs), topic0).alias("event_type"),
        "block_timestamp",
    )
    return _activity(events, ["address", "node"]).select(
        "address",
        "node",
        "total_events",
        "event_type_count",
        "event_types",
        "first_event",
        "last_event",
        "active_days",
        "events_per_day",
    )


def registry_activity(
    new_owner_children: DataFrame, transfers: DataFrame, new_resolvers: DataFrame, compat: bool = False
) -> DataFrame:
    """Per node over NewOwner (by child), Transfer and NewResolver.

    ``unique_owners`` pools owner addresses with resolver addresses, as the
    reports count them.  ``compat`` keys NewOwner by its parent node, for
    reports that expect that layout.
    """
    if compat:
        new_owner_children = new_owner_children.withColumn("node", F.col("parent_node"))

    def cols(kind: str, party: str) -> list:
        return ["node", F.lit(kind).alias("event_type"), F.col(party).alias("party"), "block_timestamp"]

    events = (
        new_owner_children.select(*cols("NewOwner", "owner"))
        .unionByName(transfers.select(*cols("Transfer", "owner")))
        .unionByName(new_resolvers.select(*cols("NewResolver", "resolver")))
        .where(F.col("node").isNotNull())
    )
    return _activity(events, ["node"], [F.count_distinct("party").alias("unique_owners")]).select(
        "node",
        "total_events",
        "event_type_count",
        "event_types",
        "first_event",
        "last_event",
        "active_days",
        "events_per_day",
        "unique_owners",
    )


def _value_of(records: Column, key: str) -> Column:
    return F.try_element_at(F.filter(records, lambda r: r["key"] == F.lit(key)), F.lit(1))["value"]


def records_with_text_key(text_records: DataFrame, key: str) -> DataFrame:
    """Records holding ``key`` (exact match), with its value."""
    has = F.exists("text_records", lambda r: r["key"] == F.lit(key))
    return text_records.where(has).select("address", "node", _value_of(F.col("text_records"), key).alias("value"))


def records_with_text_value(text_records: DataFrame, key: str, value: str) -> DataFrame:
    """Records whose ``key`` holds exactly ``value``."""
    has = F.exists("text_records", lambda r: (r["key"] == F.lit(key)) & (r["value"] == F.lit(value)))
    return text_records.where(has).select("address", "node")


def text_value_column(text_records: DataFrame, key: str) -> DataFrame:
    """One key's value as a column for every record; null when absent."""
    return text_records.select("address", "node", _value_of(F.col("text_records"), key).alias(key))
