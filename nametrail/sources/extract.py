"""Extraction of tracked logs, setName call traces and pool prices.

Extraction is a filter and a projection.  The contract addresses and start
times come from the catalog as literals, so the Parquet scan receives an
``address IN (...)`` filter and a lower bound on ``block_timestamp`` that it
can use to skip row groups; the exact per-contract start time is checked
right after the scan.  The family is tagged from a literal map, so one scan
serves every family instead of one scan per family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nametrail.functions import abi
from nametrail.functions.packing import packed, packed_words, unpacked, unpacked_words
from nametrail.sources.catalog import LOG_FAMILIES, Catalog
from nametrail.sources.tables import LOG_COLUMNS

LOG_KEY = ["transaction_hash", "log_index"]
RAW_COLUMNS = ["family", *LOG_COLUMNS]
# the raw layer is stored in folders by family and event kind
RAW_PARTITIONS = ["family", "event_kind"]
OTHER_EVENTS = "other"
# long hex texts that hardly repeat
HEX_COLUMNS = ["block_hash", "transaction_hash", "data"]


def tracked_logs(logs: DataFrame, catalog: Catalog, families=LOG_FAMILIES) -> DataFrame:
    """Logs of the catalog's contracts of ``families`` at or after each start time.

    Adds ``family``.  Repeated deliveries are still present; see
    :func:`distinct_logs`.
    """
    if isinstance(families, str):
        families = (families,)
    addresses = catalog.addresses(families)
    start = catalog.lookup(F.col("address"), "start_time", families)
    return (
        logs.where(F.col("address").isin(addresses))
        .where(F.col("block_timestamp") >= F.lit(catalog.min_start(families)))
        .where(F.col("block_timestamp") >= start)
        .select(catalog.lookup(F.col("address"), "family", families).alias("family"), *LOG_COLUMNS)
    )


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per log identity (transaction_hash, log_index).

    Repeated deliveries are identical rows, so any copy may be kept.  The
    aggregation combines map-side, so only one copy per task crosses the
    shuffle.
    """
    return logs.dropDuplicates(LOG_KEY)


def with_topic0(logs: DataFrame, topic0s) -> DataFrame:
    """Logs whose topics[0] is one of ``topic0s``.

    On the stored raw layer the same test is also made on its ``event_kind``
    folder column, so Spark reads only the folders of those events.
    """
    topic0s = list(topic0s)
    rows = logs.where(F.get(F.col("topics"), 0).isin(topic0s))
    if "event_kind" in logs.columns:
        rows = rows.where(F.col("event_kind").isin(topic0s))
    return rows


def raw_layout(raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Raw logs ready to store, each once: ``event_kind`` is topics[0] for
    catalog events, 'other' for anything else (so unknown topics cannot
    multiply folders), and rows are range-partitioned by (family, event kind,
    block) so each task writes into few folders and a hot event kind is
    spread over many tasks.

    Repeated deliveries agree in all columns, so they meet in one range and
    are dropped there, without a shuffle by log identity before.  Hex travels
    and is sorted as bytes."""
    known = sorted({s.topic0 for s in catalog.signatures if s.kind == "event"})
    topic0 = F.get(F.col("topics"), 0)
    kind = F.when(topic0.isin(known), topic0).otherwise(F.lit(OTHER_EVENTS))
    ranges = [*RAW_PARTITIONS, "block_number"]
    words = packed_words(F.col("topics"))
    small = {name: packed(F.col(name)) for name in HEX_COLUMNS}
    small |= {"topic_words": words, "topics": F.when(words.isNull(), F.col("topics"))}
    whole = {name: unpacked(F.col(name)) for name in HEX_COLUMNS}
    whole |= {"topics": F.coalesce(unpacked_words(F.col("topic_words")), F.col("topics"))}
    arranged = raw.select(*RAW_COLUMNS, kind.alias("event_kind")).withColumns(small).repartitionByRange(*ranges)
    return arranged.dropDuplicates([*ranges, *LOG_KEY]).withColumns(whole).drop("topic_words")


def extract_calls(traces: DataFrame, addresses: list[str], selector: str) -> DataFrame:
    """Successful ``call`` traces to ``addresses`` whose input starts with ``selector``.

    Adds ``_args``: the 0x-prefixed ABI arguments after the 4-byte selector,
    in lower case.
    """
    return (
        traces.where(F.col("trace_type") == "call")
        .where(F.col("error").isNull())
        .where(F.col("action.to_address").isin(list(addresses)))
        .where(F.col("action.input").startswith(selector))
        .withColumn(
            "_args",
            F.concat(F.lit("0x"), F.lower(F.substr(F.col("action.input"), F.lit(len(selector) + 1)))),
        )
    )


def set_name_calls(traces: DataFrame, catalog: Catalog) -> DataFrame:
    """Historical reverse-name claims recovered from setName call traces.

    Successful ``call`` traces to the resolvers marked ``read_traces`` whose
    input starts with the setName selector.  The arguments after the selector
    are ABI words: the node, then the offset of the name string.  Rows whose
    node or name cannot be read, or whose name is empty, are dropped.
    """
    selector = catalog.call("resolver", "setName").topic0
    addresses = sorted(c.address for c in catalog.contracts_of("resolver") if c.read_traces)
    calls = extract_calls(traces, addresses, selector).select(
        "block_number",
        "block_timestamp",
        "transaction_hash",
        F.col("action.to_address").alias("resolver_address"),
        "_args",
    )
    located = abi.with_dynamic(calls, 1, "_name", data_col="_args")
    # The decoded fields come out of a generator, so the filter below stays
    # above it instead of being inlined into every decoding step.
    decoded = F.struct(
        abi.as_hash(abi.word(F.col("_args"), 0)).alias("node"),
        abi.utf8_text(abi.dynamic_hex("_name", data_col="_args")).alias("domain_name"),
    )
    return located.select(
        "block_number",
        "block_timestamp",
        "transaction_hash",
        "resolver_address",
        F.inline(F.array(decoded)),
        F.lit("historical_trace").alias("source"),
    ).where(F.col("node").isNotNull() & F.col("domain_name").isNotNull() & (F.col("domain_name") != ""))


def _decimal_integer(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text)


def eth_usd_ticks(pool_syncs: DataFrame, catalog: Catalog) -> DataFrame:
    """Price series of the tracked ETH/USD pool: ``1e12 * reserve0 / reserve1``.

    reserve0 is USD stablecoin units (6 decimals), reserve1 wei (18
    decimals).  Null when reserve1 is zero or a reserve is not a decimal
    integer.  Repeated syncs collapse to one per (block_number, log_index).
    """
    pools = catalog.addresses("price_pool")
    r0 = _decimal_integer(F.col("reserve0")).cast("double")
    r1 = _decimal_integer(F.col("reserve1")).cast("double")
    return (
        pool_syncs.where(F.col("contract_address").isin(pools))
        .select(
            "block_number",
            "block_timestamp",
            "log_index",
            F.when(r1 != 0, F.lit(1e12) * r0 / r1).alias("eth_usd"),
        )
        .dropDuplicates(["block_number", "log_index"])
    )


def trace_interactions(traces: DataFrame, catalog: Catalog) -> DataFrame:
    """Call traces whose target is a tracked contract, tagged by family."""
    families = LOG_FAMILIES
    return traces.where(F.col("action.to_address").isin(catalog.addresses(families))).select(
        "*", catalog.lookup(F.col("action.to_address"), "family", families).alias("family")
    )


def contract_interactions(transactions: DataFrame, catalog: Catalog) -> DataFrame:
    """Transactions sent straight to a tracked contract, tagged by family."""
    families = LOG_FAMILIES
    return transactions.where(F.col("to_address").isin(catalog.addresses(families))).select(
        "transaction_hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        catalog.lookup(F.col("to_address"), "family", families).alias("family"),
        "value",
        "gas_price",
    )
