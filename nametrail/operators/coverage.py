"""How much of the tracked logs the event catalog can read.

A log is complete when its event is known in its contract's family and every
parameter lies inside the log: an indexed one has its topic, a fixed one its
word, a dynamic one its whole content.  What the bytes say does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nametrail.functions import abi
from nametrail.operators.decode import layouts
from nametrail.sources.catalog import Catalog
from nametrail.sources.extract import LOG_KEY, distinct_logs

UNKNOWN_EVENT, UNREADABLE = "unknown event", "unreadable parameters"


def _width(ptype: str) -> str:
    """How a parameter's length is told: one word, a number of bytes, or a number of words."""
    return "words" if ptype.endswith("[]") else "bytes" if ptype in ("string", "bytes") else "word"


def _inside(width: str, in_topic: bool, place: int) -> Column:
    """Whether a parameter can be read from its place."""
    if in_topic:
        return F.get("topics", F.lit(place)).isNotNull()
    if width == "word":
        return abi.word(F.col("data"), place).isNotNull()
    end = F.col(f"_d{place}_pos") - 1 + F.col(f"_d{place}_len").cast("long") * (64 if width == "words" else 2)
    return end <= F.length("data")


def with_readability(tracked: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``topic0``, ``event_name`` (null for an unknown event) and ``complete``.

    Each place that a parameter can have is checked once and becomes one bit;
    an event then only compares the bits it needs.
    """
    places: dict[tuple[str, bool, int], int] = {}
    names, needs, two_topics = [], [], []
    for s in (s for s in catalog.signatures if s.kind == "event"):
        for suffix, params in layouts(s):
            bits = [1 << places.setdefault((_width(ptype), in_topic, place), len(places)) for _, ptype, in_topic, place in params]
            names += [F.lit(f"{s.family} {s.topic0}{suffix}"), F.lit(s.event_name)]
            needs += [F.lit(f"{s.family} {s.topic0}{suffix}"), F.lit(sum(bits)).cast("long")]
            two_topics += [s.topic0] * bool(suffix)
    rows = tracked.withColumn("topic0", F.get("topics", F.lit(0)))
    for slot in sorted({place for width, in_topic, place in places if width != "word" and not in_topic}):
        rows = abi.with_dynamic(rows, slot, f"_d{slot}")
    found = F.lit(0).cast("long")
    for (width, in_topic, place), n in places.items():
        found = found + F.when(_inside(width, in_topic, place), F.lit(1 << n)).otherwise(F.lit(0))
    suffix = F.when(F.col("topic0").isin(two_topics) & (F.size("topics") == 2), "/2").otherwise("")
    rows = rows.withColumn("_layout", F.concat("family", F.lit(" "), "topic0", suffix)).withColumn("_found", found)
    need = F.try_element_at(F.create_map(*needs), F.col("_layout"))
    record = F.struct(
        *tracked.columns,
        "topic0",
        F.try_element_at(F.create_map(*names), F.col("_layout")).alias("event_name"),
        F.coalesce(F.col("_found").bitwiseAND(need) == need, F.lit(False)).alias("complete"),
    )
    # Out of a generator, so that later filters on the result aren't pushed into its making.
    return rows.select(F.inline(F.array(record)))


def coverage(checked: DataFrame) -> DataFrame:
    """Logs and complete logs per contract and event topic; copies of a log count once."""
    narrow = checked.select(*LOG_KEY, "address", "topic0", "family", "event_name", "complete", "block_timestamp")
    return (
        distinct_logs(narrow)
        .groupBy(F.col("address").alias("contract_address"), "topic0", "family", "event_name")
        .agg(
            F.count("*").alias("logs"),
            F.count_if("complete").alias("complete"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        )
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """The logs that aren't complete, with the reason."""
    reason = F.when(F.col("event_name").isNull(), UNKNOWN_EVENT).otherwise(UNREADABLE)
    return distinct_logs(checked.where(~F.col("complete"))).withColumn("reason", reason).drop("complete")
