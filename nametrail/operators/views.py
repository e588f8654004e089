"""Filtered views and summaries over the production tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators.names import ADDR_REVERSE_NODE


def _real_address(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "") & (F.col(col) != ZERO_ADDRESS)


def view_resolvers(resolvers: DataFrame) -> DataFrame:
    """Resolver rows that hold data: a real address, a text record, a content hash or a reverse name."""
    has_text = F.size("text_records") > 0
    has_hash = F.col("contenthash").isNotNull() & (F.col("contenthash") != "") & (F.col("contenthash") != "0x")
    has_name = F.col("reverseName").isNotNull() & (F.col("reverseName") != "")
    return resolvers.where(_real_address("addr") | has_text | has_hash | has_name)


def active_registry(registry: DataFrame, active: DataFrame) -> DataFrame:
    """Registry rows whose name is an active .eth name.

    Names are compared whole, so subdomains and names outside .eth drop out.
    """
    names = active.where(F.col("name").isNotNull()).select("name").distinct()
    return registry.join(names, "name", "left_semi").select(
        "node", "label_hash", "parent_node", "owner", "resolver", "name"
    )


def active_resolutions(resolutions: DataFrame, active: DataFrame) -> DataFrame:
    """Resolutions of active names, and of any name that resolves to a real address."""
    names = active.where(F.col("name").isNotNull()).select("name", F.lit(True).alias("_active")).distinct()
    flagged = resolutions.join(names, "name", "left")
    return flagged.where(F.coalesce(F.col("_active"), F.lit(False)) | _real_address("addr")).select(
        "node", "name", "addr", "texts", "addresses"
    )


def resolvers_extended(resolvers: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Resolver rows with text and address counts and a reverse-record flag.

    A row is a reverse record when its node's parent is ``addr.reverse``.
    """
    parents = hierarchy.select("node", (F.col("parent_node") == ADDR_REVERSE_NODE).alias("is_reverse_record"))
    return (
        resolvers.join(parents, "node", "left")
        .withColumn("text_count", F.size("text_records"))
        .withColumn("address_count", F.size("addresses"))
        .withColumn("is_reverse_record", F.coalesce("is_reverse_record", F.lit(False)))
    )


def resolver_coverage_stats(resolvers: DataFrame, generated_at: dt.datetime) -> DataFrame:
    """One row of coverage counts over the resolvers table."""
    def count_if(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    kind = F.col("decoded_contenthash.content_type")
    return resolvers.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("address").alias("unique_resolvers"),
        F.count_distinct("node").alias("unique_nodes"),
        count_if(_real_address("addr")).alias("records_with_address"),
        count_if(F.size("text_records") > 0).alias("records_with_texts"),
        count_if(F.size("addresses") > 0).alias("records_with_coin_addresses"),
        count_if(F.col("contenthash").isNotNull()).alias("records_with_contenthash"),
        count_if(F.col("raw_contenthash").isNotNull()).alias("records_with_raw_contenthash"),
        count_if(F.col("decoded_contenthash.decoded").isNotNull()).alias("records_with_decoded_contenthash"),
        count_if(kind == "ipfs").alias("ipfs_records"),
        count_if(kind == "ipns").alias("ipns_records"),
        count_if(kind == "swarm").alias("swarm_records"),
        count_if(F.col("reverseName").isNotNull() & (F.col("reverseName") != "")).alias("records_with_reverse_name"),
    ).withColumn("generated_at", F.lit(generated_at))
