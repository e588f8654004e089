"""Raw input tables and their declared schemas.

The raw tables are read with declared schemas, so a streaming reader and a
batch reader see the same columns, and a file with an unexpected layout fails
at the scan rather than somewhere downstream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nametrail.sources.catalog import Catalog

LOG_SCHEMA = T.StructType(
    [
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("trace_type", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField(
            "action",
            T.StructType(
                [T.StructField("to_address", T.StringType()), T.StructField("input", T.StringType())]
            ),
        ),
    ]
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", T.DecimalType(38, 0)),
        T.StructField("gas_price", T.LongType()),
    ]
)

PREIMAGE_SCHEMA = T.StructType(
    [T.StructField("hashed", T.StringType()), T.StructField("text", T.StringType())]
)

POOL_SYNC_SCHEMA = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("reserve0", T.StringType()),
        T.StructField("reserve1", T.StringType()),
    ]
)

DAILY_PRICE_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("price", T.DoubleType())]
)

SCHEMAS = {
    "chain_logs": LOG_SCHEMA,
    "call_traces": TRACE_SCHEMA,
    "chain_transactions": TRANSACTION_SCHEMA,
    "hash_preimages": PREIMAGE_SCHEMA,
    "pool_syncs": POOL_SYNC_SCHEMA,
    "daily_prices": DAILY_PRICE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A glob naming the table's file or folder, as the file stream source needs."""
    return f"{base_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table by name; tables with a declared schema are read with it."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Sources:
    """Lazy handles on every raw table of one input folder, plus its catalog."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_frames(self.table("contract_catalog"), self.table("event_signatures"))

    @property
    def logs(self) -> DataFrame:
        return self.table("chain_logs")

    @property
    def traces(self) -> DataFrame:
        return self.table("call_traces")

    @property
    def transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @property
    def preimages(self) -> DataFrame:
        return self.table("hash_preimages")

    @property
    def pool_syncs(self) -> DataFrame:
        return self.table("pool_syncs")

    @property
    def daily_prices(self) -> DataFrame:
        return self.table("daily_prices")
