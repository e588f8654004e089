"""Streams run over an input folder until caught up, with a restart in between.

A stream is started, stopped after it has caught up, and started again from
its checkpoint; the second start must neither lose nor repeat rows.  The
functions return the table the streams maintain.
"""

from __future__ import annotations

from nametrail.session import new_work_dir
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources, stream_path
from nametrail.streaming import logs as streams


BATCH_BYTES = 1 << 30


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()
        query.stop()


def stream_extract_logs(spark, base_dir, max_bytes_per_trigger: int = BATCH_BYTES):
    src = Sources(spark, base_dir)
    warehouse = Warehouse.fresh(spark, "stream-extract")
    checkpoint = new_work_dir(spark, "stream-extract-checkpoint")
    _run_twice(
        lambda: streams.start_extract(
            spark, stream_path(base_dir, "chain_logs"), src.catalog, warehouse, checkpoint,
            max_bytes_per_trigger=max_bytes_per_trigger,
        )
    )
    return warehouse.read("raw_logs").select(*streams.RAW_COLUMNS)


def stream_current_addresses(spark, base_dir, max_bytes_per_trigger: int = BATCH_BYTES):
    src = Sources(spark, base_dir)
    warehouse = Warehouse.fresh(spark, "stream-addresses")
    checkpoint = new_work_dir(spark, "stream-addresses-checkpoint")
    _run_twice(
        lambda: streams.start_current_addresses(
            spark, stream_path(base_dir, "chain_logs"), src.catalog, warehouse, checkpoint,
            max_bytes_per_trigger=max_bytes_per_trigger,
        )
    )
    streams.compact_addresses(warehouse)
    return streams.current_addresses(warehouse)
