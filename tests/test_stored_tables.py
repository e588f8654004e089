"""Tables that are loaded in steps or served from storage equal what the raw logs say."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nametrail.plans import decoding, production, refresh, serving
from nametrail.plans.production import Production
from nametrail.sources.increments import changed_ranges
from nametrail.sources.extract import tracked_logs
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources
from tests.conftest import rows_of


def _files(warehouse, table):
    return {path: path.stat().st_mtime_ns for path in Path(warehouse.root.removeprefix("file:"), table).glob("v=*/**/*.parquet")}


def test_registrar_events_arrive_late_and_are_added_once(spark, sf001):
    src = Sources(spark, sf001)
    columns = ["event", "block_number", "block_timestamp", "transaction_hash", "log_index", "contract_address", "label_hash", "owner", "expires"]
    parts = [
        decoding.decode_base_registered(spark, sf001).withColumn("event", F.lit("registered")),
        decoding.decode_base_renewed(spark, sf001).withColumns({"event": F.lit("renewed"), "owner": F.lit(None).cast("string")}),
        decoding.decode_name_migrated(spark, sf001).withColumn("event", F.lit("migrated")),
    ]
    expected = rows_of(row for part in parts for row in part.select(*columns).collect())

    warehouse = Warehouse.fresh(spark)
    some = src.logs.where((F.col("block_timestamp") < "2023-01-01") & F.col("transaction_hash").rlike("[0-7]$"))
    first = refresh.load_registrar_events(warehouse, some, src.catalog).count()
    stored = _files(warehouse, refresh.REGISTRAR_TABLE)
    assert 0 < first < len(expected)
    for _ in range(2):
        assert rows_of(refresh.load_registrar_events(warehouse, src.logs, src.catalog).select(*columns).collect()) == expected
    after = _files(warehouse, refresh.REGISTRAR_TABLE)
    assert stored.items() <= after.items()


def test_only_ranges_with_new_rows_are_compared(spark, sf001):
    src = Sources(spark, sf001)
    tracked = tracked_logs(src.logs, src.catalog)
    one = tracked.where(F.col("block_number") < 15_000_000).orderBy("transaction_hash").first()["transaction_hash"]
    warehouse = Warehouse.fresh(spark)
    refresh.extract_incremental(warehouse, src.logs.where(F.col("transaction_hash") != one), src.catalog)
    late = changed_ranges(warehouse, tracked, refresh.RAW_TABLE)
    assert late.count() == 1
    added = refresh.extract_incremental(warehouse, src.logs, src.catalog)
    assert {row.transaction_hash for row in added.collect()} == {one}
    assert changed_ranges(warehouse, tracked, refresh.RAW_TABLE).isEmpty()
    assert warehouse.read(refresh.RAW_TABLE).count() == refresh.extract_full(src.logs, src.catalog).count()


def test_checkpoint_counts_only_ranges_loaded_since_the_last_one(spark, sf001):
    src = Sources(spark, sf001)
    logs = tracked_logs(src.logs, src.catalog, "resolver")
    warehouse, before = Warehouse.fresh(spark), 0
    parts = [F.col("transaction_hash").rlike("[0-7]$") & (F.col("block_timestamp") < "2022-01-01"), F.col("block_timestamp") < "2023-01-01", F.lit(True)]
    for part in [*parts, parts[-1]]:
        arrived = logs.where(part)
        refresh.extract_incremental(warehouse, arrived, src.catalog)
        row = refresh.record_checkpoint(warehouse).first()
        rows = arrived.select("transaction_hash", "log_index", "block_number").distinct().collect()
        blocks = {r.block_number for r in rows}
        assert (row.last_processed_block, row.blocks_processed) == (max(blocks), len(blocks))
        assert (row.events_total, row.events_new) == (len(rows), len(rows) - before)
        before = len(rows)
    counted = warehouse.read("raw_logs_resolver_totals").count()
    refresh.record_checkpoint(warehouse)
    assert warehouse.read("raw_logs_resolver_totals").count() == counted


@pytest.fixture(scope="module")
def stored(spark, sf001):
    warehouse = Warehouse(spark, Warehouse.fresh(spark).root, keep_equal=True)
    serving.publish_all(Production(spark, sf001), warehouse)
    return warehouse


def test_profiles_equal_those_derived_from_raw_tables(spark, sf001, stored):
    expiry = defaultdict(list)
    for row in production.active_names(spark, sf001).where("name is not null").collect():
        expiry[row.name].append(row.max_end_time)
    records = {row.node: row for row in production.resolutions_table(spark, sf001).collect()}
    primary = {(row.address, row.name) for row in production.reverse_records_table(spark, sf001).collect()}
    expected = []
    for row in production.active_registry(spark, sf001).collect():
        record = records.get(row.node)
        addr, texts, addresses = (record.addr, record.texts, record.addresses) if record else (None, "[]", "{}")
        expected.append((row.node, row.name, row.owner, row.resolver, max(expiry[row.name]), addr, texts, addresses, (addr, row.name) in primary))
    profiles = serving.StoredNames(stored).profiles()
    assert rows_of(profiles.collect()) == rows_of(expected) and expected
    assert "chain_logs" not in profiles._jdf.queryExecution().toString()


def test_views_over_stored_tables(spark, sf001, stored):
    names = serving.StoredNames(stored)
    names.create_views("stored_")
    active = spark.sql("SELECT * FROM stored_active_names")
    assert rows_of(active.collect()) == rows_of(production.active_names(spark, sf001).select(active.columns).collect())
    assert spark.sql("SELECT * FROM stored_active_registry").count() == names.profiles().count()
    assert spark.sql("SELECT * FROM stored_resolvers").count() == production.view_resolvers(spark, sf001).count()


def test_publishing_again_keeps_every_version(spark, sf001, stored):
    tables = [*serving.STATE_TABLES, "labels", "registry", "resolvers", "resolutions", "reverse_records", "registration_periods"]
    before = {name: stored.current_version(name) for name in tables}
    serving.publish_all(Production(spark, sf001), stored)
    assert {name: stored.current_version(name) for name in tables} == before


def test_stored_files_are_compressed_well(spark):
    warehouse = Warehouse.fresh(spark)
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    warehouse.publish(rows, "hashes")
    warehouse.append(rows, "hashes")
    # 64 hex digits carry 32 bytes.
    assert sum(path.stat().st_size for path in _files(warehouse, "hashes")) < 40_000 * 45
