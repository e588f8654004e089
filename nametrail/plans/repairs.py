"""Repairs stored logs after the chain replaced blocks that had been loaded.

A replaced block comes back with another hash, and its transactions may move
to other blocks or vanish.  So here a log is the same only if its block,
transaction and index all agree, and whatever the source no longer holds goes.

Both tables are first compared by one digest per ``RANGE_BLOCKS`` blocks; only
ranges whose digests differ are compared log by log.  Copies in the source
don't change a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nametrail.operators import decode, state
from nametrail.plans.refresh import RAW_TABLE
from nametrail.sources.catalog import Catalog
from nametrail.sources.extract import RAW_COLUMNS, RAW_PARTITIONS, raw_layout, tracked_logs
from nametrail.sources.increments import differing_ranges, restart_ranges, rows_in
from nametrail.sources.storage import Warehouse

RANGE_BLOCKS = 100
LOG_IDENTITY = ["block_hash", "transaction_hash", "log_index"]
ADDRESS_TABLE = "eth_addresses"
REPAIRS_TABLE = f"{RAW_TABLE}_repairs"


def log_differences(stored: DataFrame, source: DataFrame) -> DataFrame:
    """``action`` ('removed' or 'added') and the columns of every log that only one of the tables holds."""
    ranges = differing_ranges(stored, source, LOG_IDENTITY, RANGE_BLOCKS)
    span = ranges.agg(F.min("block_range").alias("low"), F.max("block_range").alias("high")).first()
    low, high = (span["low"] or 0) * RANGE_BLOCKS, ((span["high"] or 0) + 1) * RANGE_BLOCKS - 1

    def within(logs: DataFrame, name: str) -> DataFrame:
        # The plain bounds let Parquet skip files; most repairs concern recent blocks only.
        rows = logs.where(F.col("block_number").between(low, high)).select(*RAW_COLUMNS)
        rows = rows_in(rows, ranges, RANGE_BLOCKS).dropDuplicates(LOG_IDENTITY)
        return rows.select(*LOG_IDENTITY, F.struct(*RAW_COLUMNS).alias(name))

    both = within(stored, "was").join(within(source, "now"), LOG_IDENTITY, "full")
    only_one = both.where(F.col("was").isNull() | F.col("now").isNull())
    action = F.when(F.col("now").isNull(), "removed").otherwise("added")
    return only_one.select(action.alias("action"), F.coalesce("was", "now").alias("log")).select("action", "log.*")


def corrected_addresses(addresses: DataFrame, changes: DataFrame, repaired: DataFrame, catalog: Catalog) -> DataFrame:
    """Current ETH addresses, derived anew for the records that changed logs have written to.

    A record falls back to its latest remaining address, or goes if none is left.
    """
    written = decode.addr_changed(changes, catalog, distinct=False)
    touched = written.select(F.col("contract_address").alias("_address"), F.col("node").alias("_node")).distinct()

    def same(column: str):
        return (F.col(column) == F.col("_address")) & F.col("node").eqNullSafe(F.col("_node"))

    events = decode.addr_changed(repaired, catalog, distinct=False).join(touched, same("contract_address"), "left_semi")
    untouched = addresses.join(touched, same("address"), "left_anti")
    return untouched.unionByName(state.current_eth_addresses(events))


def without(stored: DataFrame, removed: DataFrame) -> DataFrame:
    """``stored`` without the removed logs; only rows from blocks between the first and last of them are shuffled."""
    span = removed.agg(F.min("block_number").alias("low"), F.max("block_number").alias("high")).first()
    if span["low"] is None:
        return stored
    inside = F.coalesce(F.col("block_number").between(span["low"], span["high"]), F.lit(False))
    kept = stored.where(inside).join(removed.select(*LOG_IDENTITY), LOG_IDENTITY, "left_anti")
    return stored.where(~inside).unionByName(kept)


def repair_replaced_blocks(warehouse: Warehouse, logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Make the stored raw logs equal to the source again; returns the logs removed and added.

    What follows from the logs (stored current addresses, if there are any, and
    the totals behind the checkpoint) is corrected first and the logs last: a run
    that fails in between finds the same differences again.  Without
    differences nothing is rewritten, and if logs are only missing they are appended.
    """
    stored, source = warehouse.read(RAW_TABLE), tracked_logs(logs, catalog)
    found = log_differences(stored, source)
    # Stored, so that Spark knows its size and sends a short list of changes to the big table, not the reverse.
    changes = warehouse.publish(found, REPAIRS_TABLE)
    counts = {row["action"]: row["count"] for row in changes.groupBy("action").count().collect()}
    if not counts:
        return changes
    removed = changes.where("action = 'removed'")
    added = raw_layout(changes.where("action = 'added'"), catalog)
    repaired = without(stored.select(*added.columns), removed).unionByName(added)
    if warehouse.exists(ADDRESS_TABLE):
        warehouse.publish(corrected_addresses(warehouse.read(ADDRESS_TABLE), changes, repaired, catalog), ADDRESS_TABLE)
    restart_ranges(warehouse, source, RAW_TABLE, changes)
    if "removed" in counts:
        warehouse.publish(repaired, RAW_TABLE, partition_by=RAW_PARTITIONS)
    else:
        warehouse.append(added, RAW_TABLE, partition_by=RAW_PARTITIONS)
    return changes
