"""Current-state and per-record tables read straight from an input folder.

Each function takes a Spark session and the folder of raw tables and
returns one state or record table; :class:`Decoded` shares the extraction
and decoding steps between them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.functions.abi import ZERO_ADDRESS
from nametrail.operators import aggregates, decode, history, names, state
from nametrail.plans import decoding
from nametrail.sources import dictionary
from nametrail.sources.extract import set_name_calls, tracked_logs
from nametrail.session import checkpoint_root
from nametrail.sources.tables import Sources


class Decoded:
    """Decoded event tables of one input folder, built on first use.

    ``repeats`` tells whether ``tracked`` may hold repeated deliveries.
    """

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = False):
        self.src = Sources(spark, base_dir)
        self.materialize = materialize
        self.repeats = True

    @property
    def catalog(self):
        return self.src.catalog

    @cached_property
    def tracked(self) -> DataFrame:
        return tracked_logs(self.src.logs, self.catalog)

    def event(self, decoder) -> DataFrame:
        """A decoded event table, one row per log identity."""
        return decoder(self.tracked, self.catalog, distinct=self.repeats)

    def latest_input(self, decoder) -> DataFrame:
        """A decoded event table that may keep repeated deliveries.

        For latest-per-key state, identical copies cannot change the result,
        so the shuffle that removes them is skipped.
        """
        return decoder(self.tracked, self.catalog, distinct=False)

    @cached_property
    def new_owner_children(self) -> DataFrame:
        """NewOwner events with the child node they create.

        When several tables read this layer (owners, creation, the name tree),
        ``materialize`` writes it to the checkpoint folder once instead of
        hashing again for each of them.
        """
        children = names.with_child_node(self.event(decode.new_owner))
        if not self.materialize:
            return children
        checkpoint_root(self.src.spark)
        return children.checkpoint(eager=True)

    @cached_property
    def label_dict(self) -> DataFrame:
        return dictionary.load_label_dictionary(self.src.preimages)

    @cached_property
    def set_name_calls(self) -> DataFrame:
        return set_name_calls(self.src.traces, self.catalog)

    @cached_property
    def node_creation(self) -> DataFrame:
        return state.node_creation(self.new_owner_children)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return names.name_hierarchy(self.node_creation, self.label_dict)


def current_owners(spark, base_dir):
    d = Decoded(spark, base_dir)
    return state.current_owners(d.new_owner_children, d.latest_input(decode.registry_transfer))


def current_node_resolvers(spark, base_dir):
    return state.current_node_resolvers(Decoded(spark, base_dir).latest_input(decode.new_resolver))


def node_creation(spark, base_dir):
    return Decoded(spark, base_dir).node_creation


def dedupe_new_owner_events(spark, base_dir):
    return state.dedupe_new_owner_events(Decoded(spark, base_dir).latest_input(decode.new_owner))


def current_eth_addresses(spark, base_dir):
    return state.current_eth_addresses(Decoded(spark, base_dir).latest_input(decode.addr_changed))


def resolved_addresses(spark, base_dir):
    current = current_eth_addresses(spark, base_dir)
    return current.where(F.col("addr") != ZERO_ADDRESS).select("address", "node", "addr")


def resolution_history(spark, base_dir):
    """Periods in which each node resolved to one address through its resolver of the time."""
    d = Decoded(spark, base_dir)
    return history.resolution_history(d.latest_input(decode.new_resolver), d.latest_input(decode.addr_changed))


def current_contenthashes(spark, base_dir):
    return state.current_contenthashes(Decoded(spark, base_dir).latest_input(decode.contenthash_changed))


def current_pubkeys(spark, base_dir):
    return state.current_pubkeys(Decoded(spark, base_dir).latest_input(decode.pubkey_changed))


def current_reverse_names(spark, base_dir):
    d = Decoded(spark, base_dir)
    return state.current_reverse_names(d.latest_input(decode.name_changed), d.set_name_calls)


def current_abis(spark, base_dir):
    return state.current_abis(Decoded(spark, base_dir).latest_input(decode.abi_changed))


def current_interfaces(spark, base_dir):
    return state.current_interfaces(Decoded(spark, base_dir).latest_input(decode.interface_changed))


def current_authorisations(spark, base_dir):
    return state.current_authorisations(Decoded(spark, base_dir).latest_input(decode.authorisation_changed))


def text_keys_per_record(spark, base_dir):
    return state.text_keys_per_record(Decoded(spark, base_dir).latest_input(decode.text_changed))


def text_records_per_record(spark, base_dir):
    return state.text_records_per_record(Decoded(spark, base_dir).latest_input(decode.text_changed))


def coin_addresses_per_record(spark, base_dir):
    return state.coin_addresses_per_record(Decoded(spark, base_dir).latest_input(decode.address_changed))


def current_names_by_node(spark, base_dir):
    d = Decoded(spark, base_dir)
    return state.current_names_by_node(d.new_owner_children, d.label_dict)


def resolver_activity(spark, base_dir):
    d = Decoded(spark, base_dir)
    return aggregates.resolver_activity(d.tracked, d.catalog)


def registry_activity(spark, base_dir):
    d = Decoded(spark, base_dir)
    return aggregates.registry_activity(
        d.new_owner_children, d.event(decode.registry_transfer), d.event(decode.new_resolver)
    )


def records_with_text_key(spark, base_dir, key: str = "url"):
    return aggregates.records_with_text_key(text_records_per_record(spark, base_dir), key)


def records_with_text_value(spark, base_dir, key: str = "url", value: str = ""):
    return aggregates.records_with_text_value(text_records_per_record(spark, base_dir), key, value)


def text_value_column(spark, base_dir, key: str = "avatar"):
    return aggregates.text_value_column(text_records_per_record(spark, base_dir), key)


def extract_set_name_calls(spark, base_dir):
    return Decoded(spark, base_dir).set_name_calls


# Expected-result SQL (DuckDB, tables as views under their names).

CURRENT_ETH_ADDRESSES_SQL = """
WITH logs AS (
    SELECT DISTINCT l.*
    FROM chain_logs l JOIN contract_catalog c ON l.address = c.contract_address
    WHERE c.family = 'resolver' AND l.block_timestamp >= c.start_time
      AND l.topics[1] = (SELECT topic0 FROM event_signatures
                         WHERE family = 'resolver' AND signature = 'AddrChanged(bytes32,address)')
), decoded AS (
    SELECT address, block_timestamp, block_number, log_index, transaction_hash,
           CASE WHEN regexp_matches(topics[2], '^0x[0-9a-f]{64}$') THEN topics[2] END AS node,
           CASE WHEN length(data) % 2 = 0 AND length(data) >= 66 THEN '0x' || substr(data, 27, 40) END AS addr
    FROM logs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY address, node
                                 ORDER BY block_timestamp DESC, block_number DESC, log_index DESC) AS rn
    FROM decoded
)
SELECT address, node, addr, block_timestamp AS last_updated_timestamp,
       block_number AS last_updated_block, transaction_hash AS last_updated_tx
FROM ranked WHERE rn = 1
"""

RESOLVED_ADDRESSES_SQL = """
SELECT address, node, addr FROM (""" + CURRENT_ETH_ADDRESSES_SQL + """) current
WHERE addr <> '0x0000000000000000000000000000000000000000'
"""

RESOLVER_ACTIVITY_SQL = """
WITH logs AS (
    SELECT DISTINCT l.*, s.event_name
    FROM chain_logs l
    JOIN contract_catalog c ON l.address = c.contract_address
    JOIN event_signatures s ON s.family = 'resolver' AND s.topic0 = l.topics[1]
    WHERE c.family = 'resolver' AND l.block_timestamp >= c.start_time AND s.kind = 'event'
      AND s.event_name <> 'VersionChanged'
), grouped AS (
    SELECT address, topics[2] AS node, count(*) AS total_events,
           count(DISTINCT event_name) AS event_type_count,
           list_sort(list(DISTINCT event_name)) AS event_types,
           min(block_timestamp) AS first_event, max(block_timestamp) AS last_event
    FROM logs GROUP BY address, topics[2]
)
SELECT address, node, total_events, event_type_count::INTEGER AS event_type_count, event_types,
       first_event, last_event,
       floor(epoch(last_event - first_event) / 86400)::BIGINT AS active_days,
       CASE WHEN floor(epoch(last_event - first_event) / 86400) = 0 THEN total_events::DOUBLE
            ELSE total_events / floor(epoch(last_event - first_event) / 86400) END AS events_per_day
FROM grouped
"""


def _latest_sql(decoded_sql: str, keys: str, columns: str) -> str:
    """Latest row per key of a decoded event table."""
    return f"""
SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}
                                 ORDER BY block_timestamp DESC, block_number DESC, log_index DESC) AS rn
    FROM ({decoded_sql}) decoded
) ranked WHERE rn = 1
"""


_UPDATED_SQL = ("block_timestamp AS last_updated_timestamp, block_number AS last_updated_block, "
                "transaction_hash AS last_updated_tx")

CURRENT_NODE_RESOLVERS_SQL = _latest_sql(decoding.DECODE_NEW_RESOLVER_SQL, "node", f"node, resolver, {_UPDATED_SQL}")

CURRENT_PUBKEYS_SQL = _latest_sql(
    decoding.DECODE_PUBKEY_CHANGED_SQL,
    "contract_address, node",
    f"contract_address AS address, node, x AS pubkey_x, y AS pubkey_y, {_UPDATED_SQL}",
)

CURRENT_ABIS_SQL = f"""
SELECT address, node,
       list_sort(list({{'content_type': content_type, 'block_timestamp': block_timestamp,
                        'block_number': block_number, 'transaction_hash': transaction_hash}})) AS abi_types,
       max(block_timestamp) AS last_updated_timestamp, max(block_number) AS last_updated_block
FROM ({_latest_sql(decoding.DECODE_ABI_CHANGED_SQL, "contract_address, node, content_type",
                   "contract_address AS address, node, content_type, block_timestamp, block_number, transaction_hash")}) t
GROUP BY address, node
"""

CURRENT_INTERFACES_SQL = f"""
SELECT address, node,
       list_sort(list({{'interface_id': interface_id, 'implementer': implementer}})) AS interfaces,
       max(block_timestamp) AS last_updated_timestamp, max(block_number) AS last_updated_block
FROM ({_latest_sql(decoding.DECODE_INTERFACE_CHANGED_SQL, "contract_address, node, interface_id",
                   "contract_address AS address, node, interface_id, implementer, block_timestamp, block_number")}) t
WHERE implementer IS NULL OR implementer <> '0x0000000000000000000000000000000000000000'
GROUP BY address, node
"""

CURRENT_AUTHORISATIONS_SQL = f"""
SELECT address, node, owner, list_sort(list(DISTINCT target)) AS targets,
       max(block_timestamp) AS last_updated_timestamp, max(block_number) AS last_updated_block
FROM ({_latest_sql(decoding.DECODE_AUTHORISATION_CHANGED_SQL, "contract_address, node, owner, target",
                   "contract_address AS address, node, owner, target, is_authorised, block_timestamp, block_number")}) t
WHERE is_authorised
GROUP BY address, node, owner
"""

DEDUPE_NEW_OWNER_EVENTS_SQL = f"""
SELECT parent_node, label_hash, block_number, transaction_hash, block_timestamp, log_index, contract_address, owner
FROM (
    SELECT *, row_number() OVER (PARTITION BY parent_node, label_hash, block_number, transaction_hash
                                 ORDER BY log_index) AS rn
    FROM ({decoding.DECODE_NEW_OWNER_SQL}) d
) ranked WHERE rn = 1
"""
