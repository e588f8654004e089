"""Production tables: registry, resolvers, resolutions and reverse records.

Each table combines several per-key state tables that share a key.  Rather
than chaining outer joins, the inputs are unioned with their own columns and
grouped once by the key: one shuffle, combined map-side, whatever the number
of inputs.  Every input holds at most one row per key, so each output column
has at most one non-null value per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nametrail.functions import contenthash, keccak
from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators.names import ADDR_REVERSE_NODE


def _spine(parts: list[tuple[DataFrame, list[str], dict[str, Column]]], keys: list[str]) -> DataFrame:
    """Union each part's columns (others null) and take one value per key.

    ``parts`` holds (frame, key columns of that frame, output column -> expression).
    Every output column also gets a presence flag ``_has_<index>`` per part.
    """
    outputs: list[str] = []
    for _, _, cols in parts:
        outputs += [c for c in cols if c not in outputs]
    frames = []
    for i, (df, part_keys, cols) in enumerate(parts):
        select = [F.col(k).alias(o) for k, o in zip(part_keys, keys)]
        for o in outputs:
            select.append(cols[o].alias(o) if o in cols else F.lit(None).alias(o))
        select += [F.lit(j == i).alias(f"_has_{j}") for j in range(len(parts))]
        frames.append(df.select(*select))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    # collect_list skips nulls, so its first element is the one value a part
    # supplied; it also lets Spark use the hash-based object aggregate for
    # string, array and struct values
    aggs = [F.get(F.collect_list(o), 0).alias(o) for o in outputs]
    aggs += [F.max(f"_has_{j}").alias(f"_has_{j}") for j in range(len(parts))]
    return union.groupBy(*keys).agg(*aggs)


def build_registry(owners: DataFrame, resolvers: DataFrame, creation: DataFrame, full_names: DataFrame) -> DataFrame:
    """One row per node with label hash, parent, current owner, resolver and full name.

    Missing owner or resolver becomes the zero address.  A node is kept when
    it has an owner event, a non-zero resolver or a creation row.
    """
    spine = _spine(
        [
            (owners, ["node"], {"owner": F.col("owner")}),
            (resolvers, ["node"], {"resolver": F.col("resolver")}),
            (creation, ["node"], {"label_hash": F.col("label_hash"), "parent_node": F.col("parent_node")}),
            (full_names, ["node"], {"name": F.col("name")}),
        ],
        ["node"],
    )
    resolver = F.coalesce(F.col("resolver"), F.lit(ZERO_ADDRESS))
    keep = F.col("_has_0") | (resolver != ZERO_ADDRESS) | F.col("label_hash").isNotNull()
    known = F.col("_has_0") | F.col("_has_1") | F.col("_has_2")
    return spine.where(known & keep).select(
        "node",
        "label_hash",
        "parent_node",
        F.coalesce(F.col("owner"), F.lit(ZERO_ADDRESS)).alias("owner"),
        resolver.alias("resolver"),
        "name",
    )


def classify_contenthashes(raw_contenthashes: DataFrame) -> DataFrame:
    """Codec and kind of each distinct stored content hash (hex, no 0x)."""
    raw = F.col("raw_contenthash")
    distinct = raw_contenthashes.where(raw.isNotNull()).select(raw).distinct()
    with_codec = distinct.withColumn("codec", contenthash.codec(raw))
    return with_codec.select(
        "raw_contenthash",
        "codec",
        contenthash.decoded_type(raw, F.col("codec")).alias("decoded_type"),
        contenthash.content_type(F.col("codec")).alias("content_type"),
    )


def build_resolvers(
    eth_addresses: DataFrame,
    text_records: DataFrame,
    coin_addresses: DataFrame,
    contenthashes: DataFrame,
    reverse_names: DataFrame,
) -> DataFrame:
    """Per (resolver, node): address, texts, coin addresses, content hash and reverse name.

    Lists default to ``[]``, text lists to ``''`` and the coin JSON to
    ``'{}'``.  Rows with no address, text, coin, content hash or reverse
    name are dropped; pubkey, ABI and interface records alone make no row.
    Content hashes are rendered on their own rows, before the grouping.
    """
    keys = ["address", "node"]
    raw = F.col("raw_contenthash")
    spine = _spine(
        [
            (eth_addresses, keys, {"addr": F.col("addr")}),
            (text_records, keys, {"text_records": F.col("text_records"), "texts": F.col("texts_csv")}),
            (
                coin_addresses,
                keys,
                {"coin_addresses": F.col("coin_addresses"), "addresses": F.col("addresses_json")},
            ),
            (
                contenthashes,
                keys,
                {
                    "contenthash": F.col("content_hash"),
                    "raw_contenthash": raw,
                    "decoded_contenthash": F.when(raw.isNotNull(), contenthash.decode_contenthash(raw)),
                    "content_type": F.when(raw.isNotNull(), contenthash.content_type(contenthash.codec(raw))),
                },
            ),
            (reverse_names, keys, {"reverseName": F.col("name")}),
        ],
        keys,
    )
    has_data = (
        F.col("addr").isNotNull()
        | F.col("text_records").isNotNull()
        | F.col("coin_addresses").isNotNull()
        | F.col("contenthash").isNotNull()
        | F.col("reverseName").isNotNull()
    )
    return spine.where(has_data).select(
        "address",
        "node",
        "addr",
        F.coalesce("text_records", F.array().cast("array<struct<key:string,value:string>>")).alias("text_records"),
        F.coalesce("texts", F.lit("")).alias("texts"),
        F.coalesce(
            "coin_addresses", F.array().cast("array<struct<coin_type:bigint,address:string>>")
        ).alias("addresses"),
        F.coalesce("addresses", F.lit("{}")).alias("addresses_json"),
        "contenthash",
        "raw_contenthash",
        "decoded_contenthash",
        "content_type",
        "reverseName",
    )


def build_resolutions(
    registry: DataFrame, eth_addresses: DataFrame, text_records: DataFrame, coin_addresses: DataFrame
) -> DataFrame:
    """Forward resolution of each registry node through its current resolver only.

    The registry row and the three record tables are grouped once by
    (resolver, node); records held on a former resolver find no registry row
    and drop out.
    """
    keys = ["address", "node"]
    spine = _spine(
        [
            (registry, ["resolver", "node"], {"name": F.col("name")}),
            (eth_addresses, keys, {"addr": F.col("addr")}),
            (text_records, keys, {"text_records": F.col("text_records")}),
            (coin_addresses, keys, {"addresses_json": F.col("addresses_json")}),
        ],
        keys,
    )
    keep = F.col("_has_0") & (
        F.col("addr").isNotNull() | F.col("text_records").isNotNull() | F.col("addresses_json").isNotNull()
    )
    return spine.where(keep).select(
        "node",
        "name",
        "addr",
        F.coalesce(F.to_json("text_records"), F.lit("[]")).alias("texts"),
        F.coalesce("addresses_json", F.lit("{}")).alias("addresses"),
    )


def reverse_node(address: Column) -> Column:
    """Node of '<hex address without 0x>.addr.reverse'."""
    return keccak.child_node(F.lit(ADDR_REVERSE_NODE), keccak.label_hash(F.lower(F.substring(address, 3, 40))))


def build_reverse_records(eth_addresses: DataFrame, reverse_names: DataFrame) -> DataFrame:
    """Validated (address, name) pairs.

    The address's reverse node holds the name on some resolver, and the
    name's node resolves back to the address on some resolver.
    """
    addr = F.col("addr")
    claimants = (
        eth_addresses.where((addr != ZERO_ADDRESS) & (F.length(addr) == 42))
        .select(addr.alias("claimant"))
        .distinct()
        .withColumn("reverse_node", reverse_node(F.col("claimant")))
    )
    claims = reverse_names.where(F.col("name").isNotNull() & (F.col("name") != "")).select(
        F.col("node").alias("reverse_node"), "name"
    )
    claimed = claimants.join(claims, "reverse_node").select("claimant", "name").distinct()
    named = claimed.withColumn("name_node", keccak.namehash(F.col("name")))
    forward = eth_addresses.select(F.col("node").alias("name_node"), F.col("addr").alias("claimant")).distinct()
    return (
        named.join(forward, ["name_node", "claimant"], "left_semi")
        .select(F.col("claimant").alias("address"), "name")
        .distinct()
    )


def unvalidated_reverse_records(reverse_names: DataFrame) -> DataFrame:
    """Claimed reverse names without the forward check.

    ``address`` is the first 40 hex digits of the reverse node, a stable
    short key for the claim; it is not the claimant's real address (the
    validated table resolves that).
    """
    return (
        reverse_names.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .select(F.concat(F.lit("0x"), F.substring("node", 3, 40)).alias("address"), "name")
        .distinct()
    )
