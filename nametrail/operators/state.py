"""Current state: the latest (or first) event per key, and per-record collections.

"Latest" always means the greatest (block_timestamp, block_number,
log_index), so of two writes in one block the higher log index wins.  The
top-1 is a ``row_number() == 1`` window: Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so even the popular name that
carries a tenth of all resolver events sends only one row per task across
the network.

Collections (text records, coin addresses, ABIs, interfaces, authorised
targets) first pick the latest event per entry key, then drop cleared
entries, so a cleared value can never fall back to an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators.names import with_label_text

ORDER_COLUMNS = ("block_timestamp", "block_number", "log_index")


def latest_order() -> list[Column]:
    return [F.col(c).desc() for c in ORDER_COLUMNS]


def first_order() -> list[Column]:
    return [F.col(c).asc() for c in ORDER_COLUMNS]


def top_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return top_per_key(df, keys, latest_order())


def _updated(prefix: str = "last_updated") -> list[Column]:
    return [
        F.col("block_timestamp").alias(f"{prefix}_timestamp"),
        F.col("block_number").alias(f"{prefix}_block"),
        F.col("transaction_hash").alias(f"{prefix}_tx"),
    ]


# registry state ------------------------------------------------------------------


def _owner_key(new_owner_children: DataFrame, compat: bool) -> DataFrame:
    """NewOwner rows keyed by the child they create, or by the parent with ``compat``.

    Keying by the parent gives the layout some reports expect, where a
    child's owner overwrites its parent's and childless subnodes are missing.
    """
    if compat:
        return new_owner_children.withColumn("node", F.col("parent_node"))
    return new_owner_children


def current_owners(new_owner_children: DataFrame, transfers: DataFrame, compat: bool = False) -> DataFrame:
    """Latest owner per node over NewOwner (keyed by the child) and Transfer."""
    cols = ["node", "owner", "block_timestamp", "block_number", "log_index", "transaction_hash"]
    owners = _owner_key(new_owner_children, compat)
    events = owners.select(*cols).unionByName(transfers.select(*cols)).where(F.col("node").isNotNull())
    return latest_per_key(events, ["node"]).select("node", "owner", *_updated())


def current_node_resolvers(new_resolver: DataFrame) -> DataFrame:
    rows = new_resolver.where(F.col("node").isNotNull())
    return latest_per_key(rows, ["node"]).select("node", "resolver", *_updated())


def node_creation(new_owner_children: DataFrame, compat: bool = False) -> DataFrame:
    """First NewOwner per child node: its parent, label hash and creator."""
    rows = _owner_key(new_owner_children, compat).where(F.col("node").isNotNull())
    return top_per_key(rows, ["node"], first_order()).select(
        "node",
        "parent_node",
        "label_hash",
        F.col("owner").alias("creator"),
        *_updated("creation"),
    )


def dedupe_new_owner_events(new_owner: DataFrame) -> DataFrame:
    """The lowest log index per (parent, label, block, transaction)."""
    keys = ["parent_node", "label_hash", "block_number", "transaction_hash"]
    return top_per_key(new_owner, keys, [F.col("log_index").asc()]).select(
        *keys, "block_timestamp", "log_index", "contract_address", "owner"
    )


# resolver state ------------------------------------------------------------------


def _per_record(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("contract_address", "address")


def current_eth_addresses(addr_changed: DataFrame) -> DataFrame:
    rows = _per_record(addr_changed)
    return latest_per_key(rows, ["address", "node"]).select("address", "node", "addr", *_updated())


def current_contenthashes(contenthash_changed: DataFrame) -> DataFrame:
    rows = _per_record(contenthash_changed)
    return latest_per_key(rows, ["address", "node"]).select(
        "address", "node", "content_hash", "raw_contenthash", *_updated()
    )


def current_pubkeys(pubkey_changed: DataFrame) -> DataFrame:
    rows = _per_record(pubkey_changed)
    return latest_per_key(rows, ["address", "node"]).select(
        "address",
        "node",
        F.col("x").alias("pubkey_x"),
        F.col("y").alias("pubkey_y"),
        *_updated(),
    )


def current_reverse_names(name_changed: DataFrame, set_name_calls: DataFrame) -> DataFrame:
    """Latest reverse name per (resolver, node) over events and setName traces.

    At equal block time an event beats a trace; events then order by block
    and log index, traces by transaction hash and name.  An empty name can
    win.
    """
    events = _per_record(name_changed).where(F.col("name").isNotNull()).select(
        "address",
        "node",
        "name",
        F.lit("event").alias("source"),
        "block_timestamp",
        "block_number",
        "log_index",
        "transaction_hash",
    )
    traces = set_name_calls.select(
        F.col("resolver_address").alias("address"),
        "node",
        F.col("domain_name").alias("name"),
        "source",
        "block_timestamp",
        "block_number",
        F.lit(None).cast("bigint").alias("log_index"),
        "transaction_hash",
    )
    order = [
        F.col("block_timestamp").desc(),
        (F.col("source") == "event").desc(),
        F.col("block_number").desc(),
        F.col("log_index").desc_nulls_last(),
        F.col("transaction_hash").desc(),
        F.col("name").desc(),
    ]
    return top_per_key(events.unionByName(traces), ["address", "node"], order).select(
        "address", "node", "name", "source", *_updated()
    )


def current_abis(abi_changed: DataFrame) -> DataFrame:
    entries = latest_per_key(_per_record(abi_changed), ["address", "node", "content_type"])
    return entries.groupBy("address", "node").agg(
        F.sort_array(
            F.collect_list(F.struct("content_type", "block_timestamp", "block_number", "transaction_hash"))
        ).alias("abi_types"),
        F.max("block_timestamp").alias("last_updated_timestamp"),
        F.max("block_number").alias("last_updated_block"),
    )


def current_interfaces(interface_changed: DataFrame) -> DataFrame:
    entries = latest_per_key(_per_record(interface_changed), ["address", "node", "interface_id"])
    kept = entries.where(~F.coalesce(F.col("implementer") == ZERO_ADDRESS, F.lit(False)))
    return kept.groupBy("address", "node").agg(
        F.sort_array(F.collect_list(F.struct("interface_id", "implementer"))).alias("interfaces"),
        F.max("block_timestamp").alias("last_updated_timestamp"),
        F.max("block_number").alias("last_updated_block"),
    )


def current_authorisations(authorisation_changed: DataFrame) -> DataFrame:
    entries = latest_per_key(_per_record(authorisation_changed), ["address", "node", "owner", "target"])
    kept = entries.where(F.col("is_authorised"))
    return kept.groupBy("address", "node", "owner").agg(
        F.sort_array(F.collect_set("target")).alias("targets"),
        F.max("block_timestamp").alias("last_updated_timestamp"),
        F.max("block_number").alias("last_updated_block"),
    )


def text_keys_per_record(text_changed: DataFrame) -> DataFrame:
    """Keys each resolver holds per node: the latest event per indexed key."""
    rows = _per_record(text_changed).where(F.col("text_key").isNotNull() & (F.col("text_key") != ""))
    winners = latest_per_key(rows, ["address", "node", "indexed_key"])
    return (
        winners.groupBy("address", "node")
        .agg(
            F.sort_array(F.collect_set("text_key")).alias("text_keys"),
            F.max("block_timestamp").alias("last_updated_timestamp"),
        )
        .select(
            "address",
            "node",
            "text_keys",
            F.array_join("text_keys", ",").alias("text_keys_csv"),
            F.size("text_keys").alias("key_count"),
            "last_updated_timestamp",
        )
    )


def text_records_per_record(text_changed: DataFrame) -> DataFrame:
    """Current (key, value) records per resolver and node.

    v3 events carry no value: a v3 winner gives ''.  A v4 event with an
    unreadable value is not a candidate.  A key set to '' stays listed.
    """
    rows = _per_record(text_changed).where(
        F.col("text_key").isNotNull()
        & (F.col("text_key") != "")
        & ((F.col("version") == "v3") | F.col("text_value").isNotNull())
    )
    winners = latest_per_key(rows, ["address", "node", "text_key"])
    value = F.when(F.col("version") == "v4", F.col("text_value")).otherwise(F.lit(""))
    return (
        winners.groupBy("address", "node")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("text_key").alias("key"), value.alias("value")))).alias("text_records"))
        .select(
            "address",
            "node",
            "text_records",
            F.array_join(F.transform("text_records", lambda r: r["key"]), ",").alias("texts_csv"),
            F.size("text_records").alias("text_count"),
        )
    )


def coin_addresses_per_record(address_changed: DataFrame) -> DataFrame:
    """Current per-coin addresses per resolver and node, in numeric coin order."""
    rows = _per_record(address_changed).where(F.col("coin_type").isNotNull())
    winners = latest_per_key(rows, ["address", "node", "coin_type"])
    cleared = (F.col("new_address") == "0x") | (F.col("new_address") == ZERO_ADDRESS)
    kept = winners.where(~F.coalesce(cleared, F.lit(False)))
    coins = F.sort_array(
        F.collect_list(F.struct("coin_type", F.col("new_address").alias("address")))
    ).alias("coin_addresses")
    return (
        kept.groupBy("address", "node")
        .agg(coins, F.max("block_timestamp").alias("last_updated_timestamp"))
        .select(
            "address",
            "node",
            "coin_addresses",
            F.to_json(
                F.map_from_entries(
                    F.transform("coin_addresses", lambda c: F.struct(c["coin_type"].cast("string"), c["address"]))
                )
            ).alias("addresses_json"),
            F.array_join(F.transform("coin_addresses", lambda c: c["coin_type"].cast("string")), ",").alias(
                "coin_types_csv"
            ),
            F.size("coin_addresses").alias("address_count"),
            "last_updated_timestamp",
        )
    )


def current_names_by_node(new_owner_children: DataFrame, label_dict: DataFrame) -> DataFrame:
    """Every NewOwner row at its child node's latest block time, ties kept."""
    rows = new_owner_children.where(F.col("node").isNotNull())
    latest_first = Window.partitionBy("node").orderBy(F.desc("block_timestamp"))
    top = rows.withColumn("_rank", F.rank().over(latest_first)).where("_rank = 1")
    labelled = with_label_text(top, label_dict)
    return labelled.select(
        "node",
        "label_hash",
        F.coalesce("label", "label_hash").alias("label"),
        "owner",
        "block_timestamp",
    ).distinct()


def wrapped_name_state(
    wrapped: DataFrame, unwrapped: DataFrame, fuses: DataFrame, expiry: DataFrame, transfers: DataFrame,
    batches: DataFrame,
) -> DataFrame:
    """Current state of every node the name wrapper has seen.

    Each field takes its latest non-null value over the events that set it:
    ``is_wrapped`` and ``owner`` from wrap and unwrap events (transfers of one
    token or of several move the owner of a wrapped node), ``fuses`` from wrap and
    fuse events, ``expiry`` from wrap and extension events, ``name`` from
    wrap events.  One grouped aggregation over the union: each field is the
    greatest (time, block, log index, value) struct among the rows that
    carry it, combined map-side.
    """
    order = ["block_timestamp", "block_number", "log_index"]

    def rows(df: DataFrame, **fields) -> DataFrame:
        cols = {k: F.lit(None).cast(t) for k, t in
                {"is_wrapped": "boolean", "owner": "string", "fuses": "bigint", "expiry": "bigint", "name": "string"}.items()}
        cols.update(fields)
        return df.select(*order, *[c.alias(k) for k, c in cols.items()], F.col("node"))

    events = (
        rows(wrapped, is_wrapped=F.lit(True), owner=F.col("owner"), fuses=F.col("fuses"),
             expiry=F.col("expiry"), name=F.col("name"))
        .unionByName(rows(unwrapped, is_wrapped=F.lit(False), owner=F.col("owner")))
        .unionByName(rows(fuses, fuses=F.col("fuses")))
        .unionByName(rows(expiry, expiry=F.col("expiry")))
        .unionByName(
            rows(transfers.withColumnRenamed("token_id", "node"), owner=F.col("to_address"))
        )
        .unionByName(rows(batches.withColumn("node", F.explode("token_ids")), owner=F.col("to_address")))
        .where(F.col("node").isNotNull())
    )

    def latest(field: str):
        carried = F.when(F.col(field).isNotNull(), F.struct(*order, F.col(field).alias("v")))
        return F.max(carried)["v"].alias(field)

    return events.groupBy("node").agg(
        latest("name"),
        latest("is_wrapped"),
        latest("owner"),
        latest("fuses"),
        latest("expiry"),
        F.max("block_timestamp").alias("last_updated_timestamp"),
    )


def name_holders(registry: DataFrame, single: DataFrame, batch: DataFrame, wrappers: list[str]) -> DataFrame:
    """The holder behind each registry row.

    Where the registry shows one of ``wrappers``, the holder is the latest
    recipient of the node's token in that same wrapper, null if no transfer is
    known; elsewhere it is the owner.
    """
    columns = ["contract_address", "token_id", "to_address", *ORDER_COLUMNS]
    moved = single.select(*columns).unionByName(batch.withColumn("token_id", F.explode("token_ids")).select(*columns))
    moved = moved.where(F.col("token_id").isNotNull() & F.col("to_address").isNotNull())
    tokens = latest_per_key(moved, ["contract_address", "token_id"]).select(
        F.col("contract_address").alias("owner"), F.col("token_id").alias("node"), F.col("to_address").alias("recipient")
    )
    wrapped = F.coalesce(F.col("owner").isin(wrappers), F.lit(False))
    return registry.join(tokens, ["owner", "node"], "left").select(
        "node", "name", "owner", F.when(wrapped, F.col("recipient")).otherwise(F.col("owner")).alias("holder"), wrapped.alias("is_wrapped")
    )
