"""Full and incremental refresh of the raw layer and the production tables.

The raw layer is the tracked logs, one row per log identity, partitioned by
contract family.  A full extraction replaces it; an incremental one appends
the identities it does not hold, so a half-loaded block is completed, a late
log is taken whenever it arrives, a repeated batch adds nothing, and existing
files are never rewritten.  After each incremental run a one-row checkpoint is published,
always after the data it describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nametrail.operators import decode
from nametrail.operators.changes import table_changes
from nametrail.plans.production import Production, extend_label_dictionary
from nametrail.session import checkpoint_root
from nametrail.sources.catalog import Catalog
from nametrail.sources.extract import LOG_KEY, RAW_COLUMNS, RAW_PARTITIONS, distinct_logs, raw_layout, tracked_logs, with_topic0
from nametrail.sources.increments import changed_ranges, missing_logs, range_totals, record_progress
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources

RAW_TABLE = "raw_logs"
CHECKPOINT_TABLE = "checkpoint"
REGISTRAR_TABLE = "registrar_events"

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("last_processed_block", T.LongType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("blocks_processed", T.LongType()),
        T.StructField("events_total", T.LongType()),
        T.StructField("events_new", T.LongType()),
    ]
)


def extract_full(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Every tracked log once, tagged by family."""
    return distinct_logs(tracked_logs(logs, catalog)).select(*RAW_COLUMNS)


def publish_raw(warehouse: Warehouse, raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace the raw layer atomically; folders by family and event kind.

    ``raw`` may hold repeated deliveries: each log is stored once.
    """
    written = warehouse.publish(raw_layout(raw, catalog), RAW_TABLE, partition_by=RAW_PARTITIONS)
    return written.select(*RAW_COLUMNS)


def extract_incremental(
    warehouse: Warehouse,
    logs: DataFrame,
    catalog: Catalog,
    topic0s: list[str] | None = None,
    table: str = RAW_TABLE,
) -> DataFrame:
    """Append to a raw table the tracked logs it lacks; returns the appended rows.

    Late logs are taken whenever they arrive, yet only ranges of blocks that
    received rows since the last run are compared (see
    :mod:`nametrail.sources.increments`).  An empty or absent target takes the
    whole history.  ``topic0s`` restricts the load to some event kinds, for a
    table that holds only those.
    """
    tracked = tracked_logs(logs, catalog)
    if topic0s is not None:
        tracked = with_topic0(tracked, topic0s)
    ranges = changed_ranges(warehouse, tracked, table)
    fresh = raw_layout(missing_logs(warehouse, tracked, table, ranges), catalog)
    warehouse.append(fresh, table, partition_by=RAW_PARTITIONS)
    record_progress(warehouse, table, ranges)
    # Spark listed the table's files before they grew, so these are still the rows that it lacked.
    return fresh.select(*RAW_COLUMNS)


def load_registrar_events(warehouse: Warehouse, logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode and append the registrar's registrations, renewals and migrations that the table lacks.

    Only logs of these three events are read, and only missing ones are
    decoded; stored rows stay as they are.  Returns the whole table.
    """
    wanted = with_topic0(tracked_logs(logs, catalog, "base_registrar"), decode.registrar_topics(catalog))
    ranges = changed_ranges(warehouse, wanted, REGISTRAR_TABLE)
    fresh = distinct_logs(missing_logs(warehouse, wanted, REGISTRAR_TABLE, ranges))
    # The stored table is part of the plan that finds the new rows, so they are fixed before it grows.
    warehouse.append(decode.registrar_events(fresh, catalog).checkpoint(eager=True), REGISTRAR_TABLE)
    record_progress(warehouse, REGISTRAR_TABLE, ranges)
    return warehouse.read(REGISTRAR_TABLE)


def append_new_events(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose identity is not in ``existing``, each once.

    ``existing`` is only read from the batch's earliest block time on, so
    the anti-join touches the overlapping window, not the whole table.
    """
    first = batch.agg(F.min("block_timestamp").alias("t")).first()["t"]
    if first is None:
        return batch.limit(0)
    overlap = existing.where(F.col("block_timestamp") >= F.lit(first)).select(*LOG_KEY)
    return distinct_logs(batch).join(overlap, LOG_KEY, "left_anti")


def zero_checkpoint(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0, None, "initialized", 0, 0, 0)], CHECKPOINT_SCHEMA)


def ensure_checkpoint(warehouse: Warehouse) -> DataFrame:
    """The current checkpoint row; a zero row is published the first time."""
    if not warehouse.exists(CHECKPOINT_TABLE):
        warehouse.publish(zero_checkpoint(warehouse.spark), CHECKPOINT_TABLE)
    return warehouse.read(CHECKPOINT_TABLE)


def record_checkpoint(warehouse: Warehouse, family: str = "resolver", now: dt.datetime | None = None, table: str = RAW_TABLE) -> DataFrame:
    """Bring the one checkpoint row up to date with the stored logs of ``family``.

    Totals are kept per range of blocks, and a run counts only the ranges
    that were loaded since the last one.  A block lies in one range, so distinct
    blocks add up exactly.  A run that fails before its checkpoint is made up for
    by the next, and a repeated one changes no total.
    """
    previous = ensure_checkpoint(warehouse).first()["events_total"]
    totals = range_totals(warehouse, table, family).agg(
        F.coalesce(F.max("last_block"), F.lit(0)).alias("last_processed_block"),
        F.coalesce(F.sum("blocks"), F.lit(0)).alias("blocks_processed"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events_total"),
    )
    when = now or dt.datetime.now(dt.timezone.utc)
    row = totals.select(
        "last_processed_block",
        F.lit(when).alias("last_updated"),
        F.lit("completed").alias("status"),
        "blocks_processed",
        "events_total",
        (F.col("events_total") - F.lit(previous)).alias("events_new"),
    )
    return warehouse.publish(row, CHECKPOINT_TABLE)


def ingest_lag(logs: DataFrame, catalog: Catalog, checkpoint_block: int | None, as_of: dt.datetime | None = None,
               window: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Blocks the source is ahead of the checkpoint, looking at its last two days.

    ``as_of`` defaults to the newest block time of the source.
    """
    resolver_logs = tracked_logs(logs, catalog, "resolver")
    if as_of is None:
        as_of = logs.agg(F.max("block_timestamp").alias("t")).first()["t"]
    recent = resolver_logs.where(F.col("block_timestamp") >= F.lit(as_of - window))
    return recent.agg(F.max("block_number").alias("source_block")).select(
        F.lit(as_of).cast("timestamp").alias("as_of"),
        F.lit(checkpoint_block).cast("bigint").alias("checkpoint_block"),
        "source_block",
        (F.col("source_block") - F.lit(checkpoint_block).cast("bigint")).alias("lag_blocks"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def publish_production(production: Production, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write every production table into ``warehouse``; its dictionary grows by new labels.

    Each layer is computed once: the dictionary, the registry and the
    per-record state tables that several outputs share are stored first and
    read back.
    """
    checkpoint_root(warehouse.spark)
    out = {"labels": extend_label_dictionary(warehouse, production.d.label_dict)}
    production.d.label_dict = out["labels"]
    for shared in ("eth_addresses", "text_records", "coin_addresses", "reverse_names"):
        setattr(production, shared, warehouse.publish(getattr(production, shared), shared))
    out["registry"] = warehouse.publish(production.registry, "registry")
    production.registry = out["registry"]
    out["resolvers"] = warehouse.publish(production.resolvers, "resolvers", cluster_by=["address", "node"])
    out["resolutions"] = warehouse.publish(production.resolutions, "resolutions")
    out["reverse_records"] = warehouse.publish(production.reverse_records, "reverse_records")
    out["registration_periods"] = warehouse.publish(
        production.periods.repartitionByRange("event_timestamp"), "registration_periods", sort_by=["event_timestamp"]
    )
    return out


def publish_changes(warehouse: Warehouse, current: DataFrame, name: str, key: str) -> DataFrame:
    """Bring a stored table up to date and store beside it which rows changed.

    The changes are published first, so nobody sees a new version whose changes
    are not known; a run that fails in between is simply repeated.
    """
    checkpoint_root(warehouse.spark)
    current = current.checkpoint(eager=True)
    changes = warehouse.publish(table_changes(warehouse.read(name), current, key), f"{name}_changes")
    warehouse.publish(current, name)
    return changes


def production_from_raw(spark: SparkSession, base_dir: str, warehouse: Warehouse) -> Production:
    """Production tables that decode from the published raw layer.

    The raw layer is partitioned by family, so each decoder's family filter
    prunes the files it reads.  It holds each log once, so no decoder has to
    drop repeated deliveries again.
    """
    production = Production(spark, base_dir)
    production.d.tracked = warehouse.read(RAW_TABLE).select(*RAW_COLUMNS, "event_kind")
    production.d.repeats = False
    return production


def rebuild_all(spark: SparkSession, base_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Raw layer and every production table from the raw inputs of ``base_dir``."""
    src = Sources(spark, base_dir)
    ranges = changed_ranges(warehouse, tracked_logs(src.logs, src.catalog), RAW_TABLE)
    publish_raw(warehouse, tracked_logs(src.logs, src.catalog), src.catalog)
    record_progress(warehouse, RAW_TABLE, ranges)
    return publish_production(production_from_raw(spark, base_dir, warehouse), warehouse)


def extract_tracked_logs(spark, base_dir):
    """Full load of the raw layer into a fresh warehouse; returns what was written."""
    src = Sources(spark, base_dir)
    return publish_raw(Warehouse.fresh(spark), tracked_logs(src.logs, src.catalog), src.catalog)


def full_rebuild(spark, base_dir):
    """Rebuild everything into a fresh warehouse; returns the row count per table."""
    tables = rebuild_all(spark, base_dir, Warehouse.fresh(spark))
    return table_counts(tables)


def production_table_counts(spark, base_dir):
    """Row count of each production table after a full rebuild, for a run report."""
    return full_rebuild(spark, base_dir)


def refresh_incremental(
    spark: SparkSession,
    base_dir: str,
    warehouse: Warehouse,
    logs: DataFrame | None = None,
):
    """Append new raw logs, rebuild what depends on them, then move the checkpoint.

    ``logs`` defaults to the folder's log table.  Production tables are
    rebuilt from the raw layer, so the result equals a full rebuild over the
    same logs.
    """
    src = Sources(spark, base_dir)
    extract_incremental(warehouse, src.logs if logs is None else logs, src.catalog)
    tables = publish_production(production_from_raw(spark, base_dir, warehouse), warehouse)
    record_checkpoint(warehouse)
    return tables


# Expected-result SQL (DuckDB, tables as views under their names).

EXTRACT_TRACKED_LOGS_SQL = """
SELECT DISTINCT c.family, l.block_hash, l.block_number, l.block_timestamp, l.transaction_hash,
       l.transaction_index, l.log_index, l.address, l.data, l.topics
FROM chain_logs l JOIN contract_catalog c ON l.address = c.contract_address
WHERE c.family <> 'price_pool' AND l.block_timestamp >= c.start_time
"""
