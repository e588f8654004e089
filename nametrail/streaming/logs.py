"""Structured Streaming over the log table.

Both streams read ``chain_logs`` files as they arrive, with the declared log
schema, and keep their progress in a checkpoint folder, so a stopped stream
resumes where it left off.

* :func:`start_extract` appends tracked logs to the raw layer.  Each
  micro-batch is deduplicated, and what overlaps the target's blocks is
  anti-joined against it, so a re-delivered log or a batch replayed after a
  failure adds nothing.  The target table itself is the deduplication state;
  no unbounded state store is kept.
* :func:`start_current_addresses` keeps the current ETH address per
  (resolver, node).  A streaming aggregation holds the greatest event per
  key in the state store (late, older events never win; repeats change
  nothing), and each micro-batch appends a row for each key it changed.
  :func:`current_addresses` reads the latest row of each key, and
  :func:`compact_addresses` folds the changes into one row per key, as often
  as readers need it and apart from the stream.

Every micro-batch has a price of its own (progress, state, files), so batches
are best bounded by their bytes: then their number follows the volume of the
logs, not the number of files they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nametrail.operators import decode
from nametrail.sources.catalog import Catalog
from nametrail.sources.extract import LOG_KEY, RAW_COLUMNS, RAW_PARTITIONS, raw_layout, tracked_logs
from nametrail.sources.increments import RANGE_BLOCKS
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import LOG_SCHEMA

ADDRESS_TABLE = "current_eth_addresses"
ADDRESS_COLUMNS = ["address", "node", "addr", "last_updated_timestamp", "last_updated_block", "last_updated_tx"]


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The log files of ``path`` in the order of their arrival; a batch is bounded by files or by bytes, not both."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def _append_new(warehouse: Warehouse, table: str, catalog: Catalog):
    def write(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(*RAW_COLUMNS)
        span = rows.agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).first()
        if span["lo"] is None:
            return
        if warehouse.exists(table):
            known = warehouse.read(table).where(F.col("block_number").between(span["lo"], span["hi"]))
            top = known.agg(F.max("block_number")).first()[0]
            if top is not None:
                # Logs of later blocks, most of a batch that arrives in order, cannot be known yet,
                # save those that moved on by some blocks when the chain replaced one.
                later = F.col("block_number") > top + RANGE_BLOCKS
                overlap = rows.where(~later).join(known.select(*LOG_KEY), LOG_KEY, "left_anti")
                rows = rows.where(later).unionByName(overlap)
        warehouse.append(raw_layout(rows, catalog), table, partition_by=RAW_PARTITIONS)

    return write


def start_extract(
    spark: SparkSession,
    source_path: str,
    catalog: Catalog,
    warehouse: Warehouse,
    checkpoint_path: str,
    table: str = "raw_logs",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending tracked logs from the stream to ``table``; runs until caught up."""
    stream = tracked_logs(read_log_stream(spark, source_path, max_files_per_trigger, max_bytes_per_trigger), catalog)
    return (
        stream.writeStream.foreachBatch(_append_new(warehouse, table, catalog))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def _append_changes(warehouse: Warehouse, table: str):
    def write(updates: DataFrame, _epoch: int) -> None:
        warehouse.append(updates.select("address", "node", F.col("_latest").alias("event")), table)

    return write


def _latest_changes(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read(table).groupBy("address", "node").agg(F.max("event").alias("event"))


def current_addresses(warehouse: Warehouse, table: str = ADDRESS_TABLE) -> DataFrame:
    """The current ETH address per (resolver, node) from the stored changes.

    A batch that was written twice after a failure changes nothing.
    """
    return _latest_changes(warehouse, table).select(
        "address",
        "node",
        "event.addr",
        F.col("event.block_timestamp").alias("last_updated_timestamp"),
        F.col("event.block_number").alias("last_updated_block"),
        F.col("event.transaction_hash").alias("last_updated_tx"),
    )


def compact_addresses(warehouse: Warehouse, table: str = ADDRESS_TABLE) -> None:
    """Publish the changes anew with one row per key; run it while the stream is stopped."""
    warehouse.publish(_latest_changes(warehouse, table), table, cluster_by=["address", "node"])


def start_current_addresses(
    spark: SparkSession,
    source_path: str,
    catalog: Catalog,
    warehouse: Warehouse,
    checkpoint_path: str,
    table: str = ADDRESS_TABLE,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start storing each change of a current ETH address per (resolver, node) from the stream."""
    logs = tracked_logs(read_log_stream(spark, source_path, max_files_per_trigger, max_bytes_per_trigger), catalog, "resolver")
    topic0 = catalog.signature("resolver", "AddrChanged(bytes32,address)").topic0
    events = logs.where(F.get(F.col("topics"), 0) == topic0).select(
        F.col("address"),
        decode.t_hash(1).alias("node"),
        F.struct(
            "block_timestamp",
            "block_number",
            "log_index",
            "transaction_hash",
            decode.abi.as_address(decode.w(0)).alias("addr"),
        ).alias("_event"),
    )
    latest = events.groupBy("address", "node").agg(F.max("_event").alias("_latest"))
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(_append_changes(warehouse, table))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
