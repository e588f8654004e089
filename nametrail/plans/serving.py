"""Stored tables that answer questions about names without decoding a log.

:func:`publish_all` stores current state, aggregates and production tables in a
warehouse.  :class:`StoredNames` reads them back and offers the usual views:
active names, registry, resolvers and resolutions, as DataFrames and as
temporary views for SQL.  A table whose content hasn't changed keeps its
version, so publishing again from the same input changes nothing for readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.operators import aggregates, decode, registrations, state, views
from nametrail.plans.production import AS_OF, Production
from nametrail.plans.refresh import publish_production
from nametrail.sources.storage import Warehouse

#: Name of each stored state or aggregate table, and how it is built.
STATE_TABLES = {
    "owners": lambda p: p.owners,
    "node_resolvers": lambda p: p.node_resolvers,
    "node_creation": lambda p: p.d.node_creation,
    "contenthashes": lambda p: state.current_contenthashes(p.d.latest_input(decode.contenthash_changed)),
    "pubkeys": lambda p: state.current_pubkeys(p.d.latest_input(decode.pubkey_changed)),
    "abis": lambda p: state.current_abis(p.d.latest_input(decode.abi_changed)),
    "interfaces": lambda p: state.current_interfaces(p.d.latest_input(decode.interface_changed)),
    "authorisations": lambda p: state.current_authorisations(p.d.latest_input(decode.authorisation_changed)),
    "text_keys": lambda p: state.text_keys_per_record(p.d.latest_input(decode.text_changed)),
    "resolver_activity": lambda p: aggregates.resolver_activity(p.d.tracked, p.d.catalog),
    "registry_activity": lambda p: aggregates.registry_activity(
        p.d.new_owner_children, p.d.event(decode.registry_transfer), p.d.event(decode.new_resolver)
    ),
}


def publish_all(production: Production, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Store every state, aggregate and production table of ``production``."""
    stored = {name: warehouse.publish(build(production), name) for name, build in STATE_TABLES.items()}
    production.owners, production.node_resolvers = stored["owners"], stored["node_resolvers"]
    production.d.node_creation = stored["node_creation"]
    return stored | publish_production(production, warehouse)


class StoredNames:
    """Views over the tables of one warehouse, as of one time."""

    def __init__(self, warehouse: Warehouse, as_of: dt.datetime = AS_OF):
        self.warehouse = warehouse
        self.as_of = as_of

    @property
    def active_names(self) -> DataFrame:
        return registrations.active_names(self.warehouse.read("registration_periods"), self.as_of)

    @property
    def active_registry(self) -> DataFrame:
        return views.active_registry(self.warehouse.read("registry"), self.active_names)

    @property
    def active_resolutions(self) -> DataFrame:
        return views.active_resolutions(self.warehouse.read("resolutions"), self.active_names)

    @property
    def resolvers(self) -> DataFrame:
        return views.view_resolvers(self.warehouse.read("resolvers"))

    def create_views(self, prefix: str = "names_") -> None:
        """Offer the views to SQL, as ``<prefix>active_names`` and so on."""
        for name in ("active_names", "active_registry", "active_resolutions", "resolvers"):
            getattr(self, name).createOrReplaceTempView(prefix + name)

    def profiles(self) -> DataFrame:
        """Owner, resolver, expiry and records of every active name, and whether it is a primary name."""
        expiry = self.active_names.where(F.col("name").isNotNull()).groupBy("name").agg(F.max("max_end_time").alias("expires"))
        records = self.warehouse.read("resolutions").select("node", "addr", "texts", "addresses")
        primary = self.warehouse.read("reverse_records").select(F.col("address").alias("addr"), "name", F.lit(True).alias("is_primary"))
        return (
            # Names without an expiry aren't active, so this join also picks the active rows.
            self.warehouse.read("registry")
            .select("node", "name", "owner", "resolver")
            .join(expiry, "name")
            .join(records, "node", "left")
            .join(primary, ["addr", "name"], "left")
            .select(
                "node",
                "name",
                "owner",
                "resolver",
                "expires",
                "addr",
                F.coalesce("texts", F.lit("[]")).alias("texts"),
                F.coalesce("addresses", F.lit("{}")).alias("addresses"),
                F.coalesce("is_primary", F.lit(False)).alias("is_primary"),
            )
        )


def active_name_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all tables once, then read the profile of every active name from them."""
    warehouse = Warehouse.fresh(spark)
    publish_all(Production(spark, base_dir), warehouse)
    return StoredNames(warehouse).profiles()
