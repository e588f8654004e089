"""Streams over made-up log files arriving in several batches, with a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from nametrail.session import checkpoint_root
from nametrail.sources.tables import Sources
from nametrail.streaming import jobs


def _write(spark, folder, book, name):
    book.frame(spark).coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("job", [jobs.stream_current_addresses, jobs.stream_extract_logs])
def test_many_small_files_make_one_batch(spark, sf001, tmp_path, job):
    src = Sources(spark, sf001)
    src.logs.limit(3000).repartitionByRange(6, "block_number").write.parquet(f"{tmp_path}/chain_logs.parquet")
    for name in ("contract_catalog", "event_signatures"):
        src.table(name).write.parquet(f"{tmp_path}/{name}.parquet")

    def batches():
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("stream-*-checkpoint-*/commits/[0-9]*"))

    before = batches()
    assert not job(spark, str(tmp_path)).isEmpty()
    assert len(batches() - before) == 1
