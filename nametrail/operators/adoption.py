"""How many names use each kind of record, month by month.

Only the state at the end of each month matters, so the events of a record
shrink to its last one per month before anything else.  From then on changes
are counted, not states: a record held for years costs one row, and the counts
of a month are the sum of all changes up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators.registrations import utc_date


def _month(at: str) -> Column:
    return F.trunc(utc_date(F.col(at)), "month")


def record_changes(texts: DataFrame, coins: DataFrame, contenthashes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Whether a resolver held a record of a node after its last event of each month."""

    def part(events: DataFrame, kind: str, key: Column, held: Column) -> DataFrame:
        rows = events.where(F.col("node").isNotNull() & key.isNotNull())
        entry = [F.lit(kind).alias("kind"), key.alias("record_key"), "node", F.col("contract_address").alias("resolver")]
        held = F.coalesce(held, F.lit(False)).alias("held")
        return rows.select(*entry, _month("block_timestamp").alias("month"), held, F.struct("block_timestamp", "block_number", "log_index").alias("at"))

    # A text event of the later layout without a readable value says nothing.
    readable = (F.col("text_key") != "") & ((F.col("version") == "v3") | F.col("text_value").isNotNull())
    cleared = F.col("new_address").isin("0x", ZERO_ADDRESS)
    parts = [
        part(texts.where(readable), "text", F.col("text_key"), F.lit(True)),
        part(coins, "coin", F.col("coin_type").cast("string"), F.coalesce(~cleared, F.lit(True))),
        part(contenthashes, "contenthash", F.lit(""), F.col("raw_contenthash").isNotNull()),
        part(addresses, "eth", F.lit(""), F.col("addr") != ZERO_ADDRESS),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return rows.groupBy("kind", "record_key", "node", "resolver", "month").agg(F.max_by("held", "at").alias("held"))


def record_adoption(changes: DataFrame, resolver_logs: DataFrame) -> DataFrame:
    """Nodes that hold each record at the end of every month that ``resolver_logs`` span.

    A node counts once however many resolvers hold its record.
    """
    record = ["kind", "record_key"]

    def months(*of: str):
        return Window.partitionBy(*record, *of).orderBy("month")

    change = F.col("held").cast("int") - F.coalesce(F.lag("held").over(months("node", "resolver")).cast("int"), F.lit(0))
    resolvers = changes.withColumn("change", change).groupBy(*record, "node", "month").agg(F.sum("change").alias("change"))
    holders = F.sum("change").over(months("node").rowsBetween(Window.unboundedPreceding, 0))
    nodes = resolvers.withColumn("holders", holders)
    before = F.col("holders") - F.col("change")
    turned = (F.col("holders") > 0).cast("int") - (before > 0).cast("int")
    moved = nodes.groupBy(*record, "month").agg(F.sum(turned).alias("change")).where("change <> 0")

    # The count after a change lasts until the month of the next one.
    counts = moved.select(
        *record,
        "month",
        F.sum("change").over(months().rowsBetween(Window.unboundedPreceding, 0)).alias("names"),
        F.lead("month").over(months()).alias("next"),
    )
    last = resolver_logs.agg(F.max(_month("block_timestamp"))).first()[0]
    until = F.coalesce(F.add_months("next", -1), F.lit(last).cast("date"))
    return counts.where("names > 0").select(
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), *record, "names"
    )
