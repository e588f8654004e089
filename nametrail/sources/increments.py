"""Finds the source logs that a stored table lacks, without comparing all history.

The source only ever grows, but logs can arrive long after their block.  So
beside each incrementally loaded table stands a small progress table: how many
source rows each range of ``RANGE_BLOCKS`` blocks had when it was last loaded.
A run counts the source again (combined before the shuffle, so next to nothing
crosses the network) and looks only at ranges whose count has changed.  Among
them, ranges above the table's highest block are new as a whole.  Of the others
one digest per range is compared first, and only those that differ are
compared log by log.

Progress is recorded after the rows are stored.  A run that fails in between
is repeated in full and adds nothing twice.

Totals over a stored table follow the same ranges: only those loaded since the
last count are counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nametrail.session import checkpoint_root
from nametrail.sources.catalog import LOG_FAMILIES
from nametrail.sources.extract import LOG_KEY
from nametrail.sources.storage import Warehouse

RANGE_BLOCKS = 10_000


def _with_range(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block_range", F.floor(F.col("block_number") / RANGE_BLOCKS))


def _progress(table: str) -> str:
    return f"{table}_progress"


def _totals(table: str, family: str) -> str:
    return f"{table}_{family}_totals"


def _delivered(logs: DataFrame) -> DataFrame:
    return _with_range(logs.select("block_number")).groupBy("block_range").agg(F.count("*").alias("delivered"))


def changed_ranges(warehouse: Warehouse, logs: DataFrame, table: str) -> DataFrame:
    """``block_range`` and ``delivered`` of the ranges that hold other rows than at the last load."""
    counts = _delivered(logs)
    if warehouse.exists(_progress(table)):
        counts = counts.join(warehouse.read(_progress(table)), ["block_range", "delivered"], "left_anti")
    checkpoint_root(warehouse.spark)
    return counts.checkpoint(eager=True)


def rows_in(rows: DataFrame, ranges: DataFrame, blocks: int = RANGE_BLOCKS) -> DataFrame:
    """The rows whose blocks lie in ``ranges`` of ``blocks`` blocks.

    The list of ranges is bounded by the length of the chain, so it goes to the
    rows; Spark does not know its size and would shuffle them all.
    """
    ranged = rows.withColumn("block_range", F.floor(F.col("block_number") / blocks))
    return ranged.join(F.broadcast(ranges.select("block_range")), "block_range", "left_semi").drop("block_range")


def differing_ranges(one: DataFrame, other: DataFrame, identity: list[str], blocks: int = RANGE_BLOCKS) -> DataFrame:
    """``block_range`` of every range in which the two tables hold different logs.

    Copies of a log count once.  Two numbers per log are shuffled, not the logs.
    """

    def digests(logs: DataFrame, name: str) -> DataFrame:
        block_range = F.floor(F.col("block_number") / blocks).alias("block_range")
        hashes = logs.select(block_range, F.xxhash64(*identity).alias("log")).repartition("block_range").distinct()
        return hashes.groupBy("block_range").agg(F.sum(F.col("log").cast("decimal(20,0)")).alias(name))

    both = digests(one, "was").join(digests(other, "now"), "block_range", "full")
    checkpoint_root(one.sparkSession)
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select("block_range").checkpoint(eager=True)


def missing_logs(warehouse: Warehouse, logs: DataFrame, table: str, ranges: DataFrame) -> DataFrame:
    """The logs of ``ranges`` that ``table`` does not hold; repeated deliveries are still present."""
    high = None
    if warehouse.exists(table):
        stored = warehouse.read(table).select(*LOG_KEY, "block_number")
        high = stored.agg(F.max("block_number")).first()[0]
    if high is None:
        return rows_in(logs, ranges)
    # The range after the highest block counts as known, too: a log may have moved on by a block.
    is_known = (F.col("block_range") - 1) * RANGE_BLOCKS <= F.lit(high)
    known = ranges.where(is_known)
    if known.isEmpty():
        return rows_in(logs, ranges)
    differ = differing_ranges(rows_in(stored, known), rows_in(logs, known), LOG_KEY)
    late = rows_in(logs, differ).join(rows_in(stored, differ), LOG_KEY, "left_anti")
    return rows_in(logs, ranges.where(~is_known)).unionByName(late.select(*logs.columns))


def record_progress(warehouse: Warehouse, table: str, ranges: DataFrame) -> None:
    """Remember what was loaded, so that the next run can skip it."""
    if not ranges.isEmpty():
        warehouse.append(ranges.coalesce(1), _progress(table))


def restart_ranges(warehouse: Warehouse, logs: DataFrame, table: str, changes: DataFrame) -> None:
    """Take ``logs`` as loaded in full, and have the ranges of ``changes`` counted again.

    For a source that took rows back, so that its counts may have fallen.
    """
    warehouse.publish(_delivered(logs).coalesce(1), _progress(table))
    touched = _with_range(changes).select("block_range").distinct()
    for family in LOG_FAMILIES:
        if warehouse.exists(_totals(table, family)):
            kept = warehouse.read(_totals(table, family)).join(touched, "block_range", "left_anti")
            warehouse.publish(kept.coalesce(1), _totals(table, family))


def range_totals(warehouse: Warehouse, table: str, family: str) -> DataFrame:
    """``events``, ``blocks`` and ``last_block`` of one contract family in every loaded range of ``table``.

    Counts are stored with the progress they belong to, so a range is counted
    again only after it was loaded again.
    """
    stored = _totals(table, family)
    # The source only grows, so the highest count of a range is its latest.
    latest = warehouse.read(_progress(table)).groupBy("block_range").agg(F.max("delivered").alias("delivered"))
    if warehouse.exists(stored):
        latest = latest.join(warehouse.read(stored), ["block_range", "delivered"], "left_anti")
    checkpoint_root(warehouse.spark)
    pending = latest.checkpoint(eager=True)
    span = pending.agg(F.min("block_range").alias("low"), F.max("block_range").alias("high")).first()
    if span["low"] is not None:
        blocks = F.col("block_number").between(span["low"] * RANGE_BLOCKS, (span["high"] + 1) * RANGE_BLOCKS - 1)
        rows = _with_range(warehouse.read(table).where((F.col("family") == family) & blocks).select("block_number"))
        # First one row per block: a block with many logs is combined before the shuffle.
        per_block = rows.join(pending.select("block_range"), "block_range", "left_semi").groupBy("block_range", "block_number").agg(F.count("*").alias("logs"))
        counts = per_block.groupBy("block_range").agg(
            F.sum("logs").alias("events"), F.count("*").alias("blocks"), F.max("block_number").alias("last_block")
        )
        counts = pending.join(counts, "block_range", "left").fillna(0, ["events", "blocks"])
        warehouse.append(counts.coalesce(1), stored)
    newest = F.struct("delivered", "events", "blocks", "last_block")
    return warehouse.read(stored).groupBy("block_range").agg(F.max(newest).alias("now")).select("block_range", "now.events", "now.blocks", "now.last_block")
