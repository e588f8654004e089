"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nametrail.session import new_work_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(frame: DataFrame, purpose: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``frame`` to a new folder below the checkpoint folder and read it back.

    The result has no lineage: a lost executor costs at most the tasks that
    were reading it.  With ``free_shuffles`` the shuffles behind it leave the
    disks at once, not when the driver happens to collect garbage.
    """
    spark = frame.sparkSession
    folder = new_work_dir(spark, purpose)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, str(free_shuffles or before == "true").lower())
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(folder)
