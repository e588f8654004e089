"""Published tables on plain Parquet: versioned directories and a manifest.

Parquet has no transactions, so a table is a folder of immutable versions::

    <root>/<table>/v=<version>/...      data files of one version
    <root>/<table>/_manifest/...        one small JSON file per published version

Publishing writes a complete new version first and adds its manifest entry
last, so a reader that picks the newest manifest entry never sees a half
written table, and a failed job leaves the previous version in place.
Appends add files to the current version without touching existing files.
Old versions are left for an external retention policy; nothing here
deletes data.  Files are compressed with Zstandard: most columns are hex, which
Spark's default codec hardly shrinks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nametrail.session import new_work_dir

COMPRESSION = "zstd"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _version_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows in any order, by the sum of their 64-bit hashes."""
    total = F.sum(F.xxhash64(*one.columns).cast("decimal(38,0)"))
    return one.schema == other.schema and one.agg(total).first() == other.agg(total).first()


class Warehouse:
    """A folder of published tables.

    With ``keep_equal`` a table that is published again with the same rows
    keeps its version, so its readers see no change; both versions are read
    to find out.
    """

    def __init__(self, spark: SparkSession, root: str, keep_equal: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_equal = keep_equal

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's checkpoint folder."""
        return cls(spark, new_work_dir(spark, purpose))

    def _manifest(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def current_version(self, name: str) -> str | None:
        try:
            entries = self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest(name))
            latest = entries.agg(F.max("version").alias("v")).first()
        except Exception as err:  # the table has never been published
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return latest["v"] if latest else None

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has not been published in {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        sort_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name``, then switch readers to it.

        ``cluster_by`` range-partitions and sorts the files by those columns,
        so Parquet statistics let readers skip files on them.
        """
        version = _version_id()
        path = self.version_path(name, version)
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        try:
            written = self.spark.read.parquet(path)
        except AnalysisException as err:
            if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # An empty table in folders has no file yet that tells its columns.
            df.limit(0).write.mode("append").parquet(path)
            written = self.spark.read.parquet(path)
        if self.keep_equal and self.exists(name) and _same_rows(written, self.read(name)):
            return self.read(name)
        rows = written.count()
        entry = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc), rows)], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").json(self._manifest(name))
        return written

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows to the current version without rewriting existing files."""
        version = self.current_version(name)
        if version is None:
            return self.publish(df, name, partition_by=partition_by)
        writer = df.write.mode("append").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        return self.read(name)
