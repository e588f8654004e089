"""Production tables and the views over them, read from an input folder.

:class:`Production` builds every production table lazily from one folder of
raw tables; the functions below expose each table, hashing job and view as a
function of (spark, folder).  Functions whose tables are published write
them through :class:`~nametrail.sources.storage.Warehouse` (a new version,
then an atomic switch) and return what was written.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.functions import keccak
from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators import adoption, decode, lookalikes, names, registrations, state, tables, tenure, views
from nametrail.plans.records import Decoded
from nametrail.session import checkpoint_root
from nametrail.sources import dictionary
from nametrail.sources.extract import contract_interactions as interactions
from nametrail.sources.extract import eth_usd_ticks, tracked_logs
from nametrail.sources.storage import Warehouse

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


class Production:
    """Every production table of one input folder, built on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.d = Decoded(spark, base_dir, materialize=True)

    @property
    def src(self):
        return self.d.src

    @cached_property
    def owners(self) -> DataFrame:
        return state.current_owners(self.d.new_owner_children, self.d.latest_input(decode.registry_transfer))

    @cached_property
    def node_resolvers(self) -> DataFrame:
        return state.current_node_resolvers(self.d.latest_input(decode.new_resolver))

    @cached_property
    def full_names(self) -> DataFrame:
        return names.expand_full_names(self.d.hierarchy)

    @cached_property
    def registry(self) -> DataFrame:
        return tables.build_registry(self.owners, self.node_resolvers, self.d.node_creation, self.full_names)

    @cached_property
    def eth_addresses(self) -> DataFrame:
        return state.current_eth_addresses(self.d.latest_input(decode.addr_changed))

    @cached_property
    def text_records(self) -> DataFrame:
        return state.text_records_per_record(self.d.latest_input(decode.text_changed))

    @cached_property
    def coin_addresses(self) -> DataFrame:
        return state.coin_addresses_per_record(self.d.latest_input(decode.address_changed))

    @cached_property
    def reverse_names(self) -> DataFrame:
        return state.current_reverse_names(self.d.latest_input(decode.name_changed), self.d.set_name_calls)

    @cached_property
    def resolvers(self) -> DataFrame:
        return tables.build_resolvers(
            self.eth_addresses,
            self.text_records,
            self.coin_addresses,
            state.current_contenthashes(self.d.latest_input(decode.contenthash_changed)),
            self.reverse_names,
        )

    @cached_property
    def resolutions(self) -> DataFrame:
        return tables.build_resolutions(self.registry, self.eth_addresses, self.text_records, self.coin_addresses)

    @cached_property
    def reverse_records(self) -> DataFrame:
        return tables.build_reverse_records(self.eth_addresses, self.reverse_names)

    @cached_property
    def timeline(self) -> DataFrame:
        return registrations.registration_events_timeline(
            self.d.event(decode.controller_registered),
            self.d.event(decode.controller_renewed),
            self.d.event(decode.name_migrated),
            self.d.label_dict,
        )

    @cached_property
    def ticks(self) -> DataFrame:
        return eth_usd_ticks(self.src.pool_syncs, self.d.catalog)

    @cached_property
    def priced(self) -> DataFrame:
        """The timeline with prices.  The as-of join reads the timeline twice
        (bucket sizes, then the events themselves), so it is materialized
        in the checkpoint folder first."""
        checkpoint_root(self.spark)
        return registrations.with_price(self.timeline.checkpoint(eager=True), self.ticks)

    @cached_property
    def prices(self) -> DataFrame:
        return registrations.price_at_events(self.priced)

    @cached_property
    def periods(self) -> DataFrame:
        return registrations.registration_periods(self.priced)

    def active_names(self, as_of: dt.datetime = AS_OF) -> DataFrame:
        return registrations.active_names(self.timeline, as_of)


# hashing and dictionary jobs ------------------------------------------------------


def load_label_dictionary(spark, base_dir):
    """Load the dictionary into a fresh warehouse (only when it is empty there)."""
    d = Decoded(spark, base_dir)
    warehouse = Warehouse.fresh(spark)
    return ensure_label_dictionary(warehouse, dictionary.load_label_dictionary(d.src.preimages))


def ensure_label_dictionary(warehouse: Warehouse, loaded: DataFrame) -> DataFrame:
    """The warehouse's dictionary; it is written from ``loaded`` only when absent or empty."""
    if warehouse.exists("labels"):
        current = warehouse.read("labels")
        if not current.isEmpty():
            return current
    return warehouse.publish(loaded, "labels")


def extend_label_dictionary(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """The warehouse's dictionary with those of ``labels`` added whose hash it lacks.

    Stored entries are neither changed nor rewritten.
    """
    if not warehouse.exists("labels"):
        return warehouse.publish(labels, "labels")
    checkpoint_root(warehouse.spark)
    fresh = labels.join(warehouse.read("labels").select("label_hash"), "label_hash", "left_anti").checkpoint(eager=True)
    return warehouse.read("labels") if fresh.isEmpty() else warehouse.append(fresh.select("label_hash", "label"), "labels")


def recover_unknown_labels(spark, base_dir):
    """Texts of registered label hashes that the dictionary lacks, found among names seen on chain.

    They are added to the stored dictionary, so the next refresh shows them in names.
    """
    d = Decoded(spark, base_dir)
    warehouse = Warehouse.fresh(spark)
    extend_label_dictionary(warehouse, d.label_dict)
    recovered = recover_into(warehouse, d)
    return recovered.select(F.concat(F.lit("0x"), F.lower(F.hex("label_hash"))).alias("label_hash"), "label", "sources")


def recover_into(warehouse: Warehouse, d: Decoded) -> DataFrame:
    """Recover labels that the warehouse's dictionary lacks and add them to it; returns them with their sources."""
    whole, parts = F.array("name"), F.split("name", r"\.")
    seen = [
        (d.latest_input(decode.controller_registered), whole, "controller"),
        (d.latest_input(decode.controller_renewed), whole, "controller"),
        (d.latest_input(decode.name_wrapped), parts, "wrapper"),
        (d.latest_input(decode.name_changed), parts, "reverse"),
        (d.set_name_calls.withColumnRenamed("domain_name", "name"), parts, "reverse"),
    ]
    texts = [rows.select(F.explode(labels).alias("label"), F.lit(source).alias("source")) for rows, labels, source in seen]
    candidates = texts[0]
    for more in texts[1:]:
        candidates = candidates.unionByName(more)
    hashes = d.latest_input(decode.new_owner).select(keccak.hex32_bytes(F.col("label_hash")).alias("label_hash"))
    recovered = dictionary.recovered_labels(hashes, warehouse.read("labels"), candidates).checkpoint(eager=True)
    extend_label_dictionary(warehouse, recovered.select("label_hash", "label"))
    return recovered


def hash_labels(spark, base_dir):
    return dictionary.hash_labels(Decoded(spark, base_dir).src.preimages)


def derive_child_nodes(spark, base_dir):
    edges = Decoded(spark, base_dir).event(decode.new_owner).select("parent_node", "label_hash").distinct()
    return edges.withColumn("node", keccak.child_node(F.col("parent_node"), F.col("label_hash")))


def namehash_names(spark, base_dir):
    claimed = Decoded(spark, base_dir).event(decode.name_changed)
    distinct = claimed.where(F.col("name").isNotNull()).select("name").distinct()
    return distinct.withColumn("node", keccak.namehash(F.col("name")))


def classify_contenthashes(spark, base_dir):
    return tables.classify_contenthashes(Decoded(spark, base_dir).event(decode.contenthash_changed))


# name tree -------------------------------------------------------------------------


def name_hierarchy(spark, base_dir):
    return Decoded(spark, base_dir).hierarchy


def expand_full_names(spark, base_dir):
    return Production(spark, base_dir).full_names


def registry_table(spark, base_dir):
    return Warehouse.fresh(spark).publish(Production(spark, base_dir).registry, "registry")


# resolver records --------------------------------------------------------------------


def resolvers_table(spark, base_dir):
    return Production(spark, base_dir).resolvers


def resolutions_table(spark, base_dir):
    return Warehouse.fresh(spark).publish(Production(spark, base_dir).resolutions, "resolutions")


def reverse_records_table(spark, base_dir):
    return Warehouse.fresh(spark).publish(Production(spark, base_dir).reverse_records, "reverse_records")


def unvalidated_reverse_records(spark, base_dir):
    return tables.unvalidated_reverse_records(Production(spark, base_dir).reverse_names)


def resolver_coverage_stats(spark, base_dir):
    return views.resolver_coverage_stats(Production(spark, base_dir).resolvers, AS_OF)


def resolvers_extended(spark, base_dir):
    p = Production(spark, base_dir)
    return views.resolvers_extended(p.resolvers, p.d.hierarchy)


def view_resolvers(spark, base_dir):
    return views.view_resolvers(Production(spark, base_dir).resolvers)


# registrations -----------------------------------------------------------------------


def registration_events_timeline(spark, base_dir):
    return Production(spark, base_dir).timeline


def eth_usd_ticks_job(spark, base_dir):
    return Production(spark, base_dir).ticks


def price_at_registration(spark, base_dir):
    return Production(spark, base_dir).prices


def registration_periods(spark, base_dir):
    periods = Production(spark, base_dir).periods
    return Warehouse.fresh(spark).publish(periods.repartitionByRange("event_timestamp"), "registration_periods", sort_by=["event_timestamp"])


def active_names(spark, base_dir):
    return Production(spark, base_dir).active_names()


def active_registry(spark, base_dir):
    p = Production(spark, base_dir)
    return views.active_registry(p.registry, p.active_names())


def active_resolutions(spark, base_dir):
    p = Production(spark, base_dir)
    return views.active_resolutions(p.resolutions, p.active_names())


def registrations_with_daily_price(spark, base_dir):
    p = Production(spark, base_dir)
    return registrations.with_daily_price(p.timeline, p.src.daily_prices)


def periods_with_transactions(spark, base_dir):
    p = Production(spark, base_dir)
    return registrations.with_transactions(p.timeline, p.src.transactions)



def contract_interactions(spark, base_dir):
    src = Decoded(spark, base_dir).src
    return interactions(src.transactions, src.catalog)


# Expected-result SQL (DuckDB, tables as views under their names).

CONTRACT_INTERACTIONS_SQL = """
SELECT t.transaction_hash, t.block_number, t.block_timestamp, t.from_address, t.to_address,
       c.family, t.value, t.gas_price
FROM chain_transactions t JOIN contract_catalog c ON t.to_address = c.contract_address
WHERE c.family <> 'price_pool'
"""

ETH_USD_TICKS_SQL = """
SELECT DISTINCT block_number, block_timestamp, log_index,
       CASE WHEN regexp_matches(reserve0, '^[0-9]+$') AND regexp_matches(reserve1, '^[0-9]+$')
                 AND reserve1::DOUBLE <> 0
            THEN 1e12 * reserve0::DOUBLE / reserve1::DOUBLE END AS eth_usd
FROM pool_syncs
WHERE contract_address IN (SELECT contract_address FROM contract_catalog WHERE family = 'price_pool')
"""

LOAD_LABEL_DICTIONARY_SQL = """
WITH cleaned AS (
    SELECT regexp_replace(hashed, '^0[xX]', '') AS digits, text FROM hash_preimages
    WHERE hashed IS NOT NULL AND text IS NOT NULL AND text <> ''
)
SELECT unhex(digits) AS label_hash, min(text) AS label
FROM cleaned WHERE regexp_matches(digits, '^[0-9a-fA-F]{64}$')
GROUP BY unhex(digits)
"""

# registration events (controller registrations and renewals, base registrar
# migrations) priced by the latest tick at or before them, via an ASOF join
PRICE_AT_REGISTRATION_SQL = """
WITH events AS (
    SELECT DISTINCT l.transaction_hash, l.log_index, l.block_timestamp AS event_timestamp
    FROM chain_logs l
    JOIN contract_catalog c ON l.address = c.contract_address
    JOIN event_signatures s ON s.family = c.family AND s.topic0 = l.topics[1]
    WHERE l.block_timestamp >= c.start_time
      AND ((c.family = 'controller' AND s.event_name IN ('NameRegistered', 'NameRenewed'))
           OR (c.family = 'base_registrar' AND s.event_name = 'NameMigrated'))
), ticks AS (
    SELECT block_timestamp, arg_max(eth_usd, (block_number, log_index)) AS eth_usd
    FROM (""" + ETH_USD_TICKS_SQL + """) t
    WHERE eth_usd IS NOT NULL
    GROUP BY block_timestamp
)
SELECT e.transaction_hash, e.log_index, e.event_timestamp, t.eth_usd AS eth_usd_rate,
       t.block_timestamp AS tick_timestamp
FROM events e ASOF LEFT JOIN ticks t ON e.event_timestamp >= t.block_timestamp
"""

REGISTRATIONS_WITH_DAILY_PRICE_SQL = """
WITH events AS (
    SELECT DISTINCT l.transaction_hash, l.log_index, l.block_timestamp AS event_timestamp
    FROM chain_logs l
    JOIN contract_catalog c ON l.address = c.contract_address
    JOIN event_signatures s ON s.family = c.family AND s.topic0 = l.topics[1]
    WHERE l.block_timestamp >= c.start_time
      AND ((c.family = 'controller' AND s.event_name IN ('NameRegistered', 'NameRenewed'))
           OR (c.family = 'base_registrar' AND s.event_name = 'NameMigrated'))
)
SELECT e.transaction_hash, e.log_index, CAST(timezone('UTC', e.event_timestamp) AS DATE) AS event_date,
       p.price AS daily_price
FROM events e LEFT JOIN daily_prices p ON p.date = CAST(timezone('UTC', e.event_timestamp) AS DATE)
"""


def registration_revenue_by_month(spark, base_dir):
    """Monthly registration revenue in ETH and USD, split by event kind."""
    return registrations.revenue_by_month(Production(spark, base_dir).periods)


def wrapped_name_state(spark, base_dir):
    """Current owner, fuses, expiry and wrap status of every wrapped node."""
    d = Decoded(spark, base_dir)
    return state.wrapped_name_state(
        d.latest_input(decode.name_wrapped),
        d.latest_input(decode.name_unwrapped),
        d.latest_input(decode.fuses_set),
        d.latest_input(decode.expiry_extended),
        d.latest_input(decode.transfer_single),
        d.latest_input(decode.transfer_batch),
    )


def name_lifecycle(spark, base_dir):
    """Registration history and status of every .eth label hash at the reporting time."""
    return registrations.name_lifecycle(Production(spark, base_dir).timeline, AS_OF)


def name_lapses(spark, base_dir):
    """Registrations of .eth names that had lapsed past their grace period."""
    return registrations.name_lapses(Production(spark, base_dir).timeline)


def renewal_cohorts(spark, base_dir):
    """Share of the .eth names first registered in a month that were still held years later."""
    return registrations.renewal_cohorts(Production(spark, base_dir).timeline, AS_OF)


def name_holders(spark, base_dir):
    """Who holds each name: its registry owner, or the token holder behind a name wrapper."""
    p = Production(spark, base_dir)
    return state.name_holders(
        p.registry,
        p.d.latest_input(decode.transfer_single),
        p.d.latest_input(decode.transfer_batch),
        p.d.catalog.addresses("name_wrapper"),
    )


def holder_tenure(spark, base_dir):
    """For how long each account has held a .eth name, and until when it still does."""
    d = Decoded(spark, base_dir)
    events = (decode.base_transfer, decode.base_registered, decode.base_renewed, decode.name_migrated)
    return tenure.holder_tenure(tenure.holdings(*map(d.latest_input, events), AS_OF))


def reconcile_registrations(spark, base_dir):
    """Registrar and controller events matched by transaction and name, with what does not agree."""
    d = Decoded(spark, base_dir)
    events = (decode.base_registered, decode.base_renewed, decode.controller_registered, decode.controller_renewed)
    return registrations.reconcile_registrations(*map(d.event, events), d.src.transactions)


def record_adoption(spark, base_dir):
    """How many names hold each text key, coin address, content hash or ETH address at every month's end."""
    d = Decoded(spark, base_dir)
    events = (decode.text_changed, decode.address_changed, decode.contenthash_changed, decode.addr_changed)
    return adoption.record_adoption(adoption.record_changes(*map(d.latest_input, events)), tracked_logs(d.src.logs, d.catalog, "resolver"))


def subname_totals(spark, base_dir):
    """Size of the tree below every second-level name."""
    p = Production(spark, base_dir)
    return names.subname_totals(p.d.node_creation, p.full_names, p.owners, p.resolutions)


def lookalike_names(spark, base_dir):
    """Names one typing slip away from a name an account goes by that pay somebody else."""
    p = Production(spark, base_dir)
    in_use = p.reverse_records.select("address", keccak.normalized("name").alias("name"))
    # Names that normalizing changes can't be reached by typing them.
    paying = p.resolutions.where(F.col("name").endswith(".eth") & (F.col("addr") != ZERO_ADDRESS)).select("node", "name", "addr")
    typed = paying.withColumn("normalized", keccak.normalized("name")).where("name = normalized")
    return lookalikes.lookalike_names(in_use, typed)
