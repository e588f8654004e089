"""Decoded event tables read straight from an input folder.

Each function takes a Spark session and the folder holding the raw tables,
extracts the tracked logs and returns one decoded event table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nametrail.operators import coverage, decode
from nametrail.sources.extract import tracked_logs
from nametrail.sources.storage import Warehouse
from nametrail.sources.tables import Sources


def _decoded(spark: SparkSession, base_dir: str, decoder, families) -> DataFrame:
    src = Sources(spark, base_dir)
    return decoder(tracked_logs(src.logs, src.catalog, families), src.catalog)


def decode_new_owner(spark, base_dir):
    return _decoded(spark, base_dir, decode.new_owner, "registry")


def decode_registry_transfer(spark, base_dir):
    return _decoded(spark, base_dir, decode.registry_transfer, "registry")


def decode_new_resolver(spark, base_dir):
    return _decoded(spark, base_dir, decode.new_resolver, "registry")


def decode_new_ttl(spark, base_dir):
    return _decoded(spark, base_dir, decode.new_ttl, "registry")


def decode_name_migrated(spark, base_dir):
    return _decoded(spark, base_dir, decode.name_migrated, "base_registrar")


def decode_base_registered(spark, base_dir):
    return _decoded(spark, base_dir, decode.base_registered, "base_registrar")


def decode_base_renewed(spark, base_dir):
    return _decoded(spark, base_dir, decode.base_renewed, "base_registrar")


def decode_base_transfer(spark, base_dir):
    return _decoded(spark, base_dir, decode.base_transfer, "base_registrar")


def decode_controller_registered(spark, base_dir):
    return _decoded(spark, base_dir, decode.controller_registered, "controller")


def decode_controller_renewed(spark, base_dir):
    return _decoded(spark, base_dir, decode.controller_renewed, "controller")


def decode_controller_versions(spark, base_dir):
    """Controller registrations and renewals with their event layout and raw payload."""
    rows = _decoded(spark, base_dir, decode.controller_versions, "controller")
    names = {"contract_address": "address", "label_hash": "label"}
    columns = ["transaction_hash", "block_number", "block_timestamp", "block_hash", "log_index", "address", "event_name", "label", "owner", "data", "version"]
    return rows.withColumnsRenamed(names).select(*columns)


def catalog_coverage(spark, base_dir):
    """How many logs of each contract and topic the catalog decodes; the rest goes to the table ``quarantine``."""
    return report_coverage(Warehouse.fresh(spark), Sources(spark, base_dir))


def report_coverage(warehouse: Warehouse, src: Sources) -> DataFrame:
    """Put the logs that can't be decoded in full into ``quarantine``; returns the counts of all."""
    checked = coverage.with_readability(tracked_logs(src.logs, src.catalog), src.catalog)
    warehouse.publish(coverage.quarantine(checked), "quarantine")
    return coverage.coverage(checked)


def decode_abi_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.abi_changed, "resolver")


def decode_addr_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.addr_changed, "resolver")


def decode_address_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.address_changed, "resolver")


def decode_authorisation_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.authorisation_changed, "resolver")


def decode_contenthash_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.contenthash_changed, "resolver")


def decode_interface_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.interface_changed, "resolver")


def decode_name_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.name_changed, "resolver")


def decode_pubkey_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.pubkey_changed, "resolver")


def decode_text_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.text_changed, "resolver")


def decode_version_changed(spark, base_dir):
    return _decoded(spark, base_dir, decode.version_changed, "resolver")


def decode_name_wrapped(spark, base_dir):
    return _decoded(spark, base_dir, decode.name_wrapped, "name_wrapper")


def decode_name_unwrapped(spark, base_dir):
    return _decoded(spark, base_dir, decode.name_unwrapped, "name_wrapper")


def decode_fuses_set(spark, base_dir):
    return _decoded(spark, base_dir, decode.fuses_set, "name_wrapper")


def decode_expiry_extended(spark, base_dir):
    return _decoded(spark, base_dir, decode.expiry_extended, "name_wrapper")


def decode_transfer_single(spark, base_dir):
    return _decoded(spark, base_dir, decode.transfer_single, "name_wrapper")


def decode_transfer_batch(spark, base_dir):
    return _decoded(spark, base_dir, decode.transfer_batch, "name_wrapper")


def decode_approval_for_all(spark, base_dir):
    return _decoded(spark, base_dir, decode.approval_for_all, "name_wrapper")


def decode_all_events(spark, base_dir):
    src = Sources(spark, base_dir)
    return decode.all_events(tracked_logs(src.logs, src.catalog), src.catalog)


# Expected-result SQL (DuckDB, tables as views under their names) for decoders whose
# fields are plain hex slices and small integers.

DECODE_NEW_OWNER_SQL = """
WITH logs AS (
    SELECT DISTINCT l.*
    FROM chain_logs l JOIN contract_catalog c ON l.address = c.contract_address
    WHERE c.family = 'registry' AND l.block_timestamp >= c.start_time
      AND l.topics[1] = (SELECT topic0 FROM event_signatures
                         WHERE family = 'registry' AND signature = 'NewOwner(bytes32,bytes32,address)')
)
SELECT block_number, block_timestamp, transaction_hash, log_index, address AS contract_address,
       CASE WHEN regexp_matches(topics[2], '^0x[0-9a-f]{64}$') THEN topics[2] END AS parent_node,
       CASE WHEN regexp_matches(topics[3], '^0x[0-9a-f]{64}$') THEN topics[3] END AS label_hash,
       CASE WHEN length(data) % 2 = 0 AND length(data) >= 66 THEN '0x' || substr(data, 27, 40) END AS owner
FROM logs
"""

DECODE_ADDR_CHANGED_SQL = """
WITH logs AS (
    SELECT DISTINCT l.*
    FROM chain_logs l JOIN contract_catalog c ON l.address = c.contract_address
    WHERE c.family = 'resolver' AND l.block_timestamp >= c.start_time
      AND l.topics[1] = (SELECT topic0 FROM event_signatures
                         WHERE family = 'resolver' AND signature = 'AddrChanged(bytes32,address)')
)
SELECT block_number, block_timestamp, transaction_hash, log_index, address AS contract_address,
       CASE WHEN regexp_matches(topics[2], '^0x[0-9a-f]{64}$') THEN topics[2] END AS node,
       CASE WHEN length(data) % 2 = 0 AND length(data) >= 66 THEN '0x' || substr(data, 27, 40) END AS addr
FROM logs
"""

DECODE_BASE_RENEWED_SQL = """
WITH logs AS (
    SELECT DISTINCT l.*
    FROM chain_logs l JOIN contract_catalog c ON l.address = c.contract_address
    WHERE c.family = 'base_registrar' AND l.block_timestamp >= c.start_time
      AND l.topics[1] = (SELECT topic0 FROM event_signatures
                         WHERE family = 'base_registrar' AND signature = 'NameRenewed(uint256,uint256)')
), words AS (
    SELECT *, CASE WHEN length(data) % 2 = 0 AND length(data) >= 66 THEN substr(data, 3, 64) END AS w0
    FROM logs
)
SELECT block_number, block_timestamp, transaction_hash, log_index, address AS contract_address,
       CASE WHEN regexp_matches(topics[2], '^0x[0-9a-f]{64}$') THEN topics[2] END AS label_hash,
       CASE WHEN regexp_matches(w0, '^0{48}[0-7]') THEN ('0x' || substr(w0, 49, 16))::BIGINT END AS expires
FROM words
"""

# Logs of one event signature of one family, one row per identity.
_EVENT_LOGS_SQL = """
    SELECT DISTINCT l.*
    FROM chain_logs l JOIN contract_catalog c ON l.address = c.contract_address
    WHERE c.family = '{family}' AND l.block_timestamp >= c.start_time
      AND l.topics[1] = (SELECT topic0 FROM event_signatures
                         WHERE family = '{family}' AND signature = '{signature}')
"""

# Field extraction used by the decoders below: topic k as a hash or an
# address, data word i as hex digits, an address or a bigint.
_WORDS_SQL = """
    SELECT *,
      CASE WHEN starts_with(data, '0x') AND length(data) % 2 = 0 AND length(data) >= 66 THEN substr(data, 3, 64) END AS w0,
      CASE WHEN starts_with(data, '0x') AND length(data) % 2 = 0 AND length(data) >= 130 THEN substr(data, 67, 64) END AS w1,
      CASE WHEN regexp_matches(lower(topics[2]), '^0x[0-9a-f]{{64}}$') THEN lower(topics[2]) END AS t1,
      CASE WHEN regexp_matches(lower(topics[3]), '^0x[0-9a-f]{{64}}$') THEN lower(topics[3]) END AS t2,
      CASE WHEN regexp_matches(lower(topics[4]), '^0x[0-9a-f]{{64}}$') THEN lower(topics[4]) END AS t3
    FROM ({logs}) logs
"""

_POSITION_SQL = "block_number, block_timestamp, transaction_hash, log_index, address AS contract_address"


def _long_sql(word: str) -> str:
    return f"CASE WHEN regexp_matches({word}, '^0{{48}}[0-7][0-9a-f]{{15}}$') THEN ('0x' || substr({word}, 49, 16))::BIGINT END"


def _event_sql(family: str, signature: str, fields: str) -> str:
    logs = _EVENT_LOGS_SQL.format(family=family, signature=signature)
    return f"SELECT {_POSITION_SQL}, {fields} FROM ({_WORDS_SQL.format(logs=logs)}) w"


DECODE_REGISTRY_TRANSFER_SQL = _event_sql(
    "registry", "Transfer(bytes32,address)", "t1 AS node, '0x' || substr(w0, 25, 40) AS owner"
)
DECODE_NEW_RESOLVER_SQL = _event_sql(
    "registry", "NewResolver(bytes32,address)", "t1 AS node, '0x' || substr(w0, 25, 40) AS resolver"
)
DECODE_NEW_TTL_SQL = _event_sql("registry", "NewTTL(bytes32,uint64)", f"t1 AS node, {_long_sql('w0')} AS ttl")
DECODE_NAME_MIGRATED_SQL = _event_sql(
    "base_registrar",
    "NameMigrated(uint256,address,uint256)",
    f"t1 AS label_hash, '0x' || substr(t2, 27, 40) AS owner, {_long_sql('w0')} AS expires",
)
DECODE_BASE_REGISTERED_SQL = _event_sql(
    "base_registrar",
    "NameRegistered(uint256,address,uint256)",
    f"t1 AS label_hash, '0x' || substr(t2, 27, 40) AS owner, {_long_sql('w0')} AS expires",
)
DECODE_BASE_TRANSFER_SQL = _event_sql(
    "base_registrar",
    "Transfer(address,address,uint256)",
    "'0x' || substr(t1, 27, 40) AS from_address, '0x' || substr(t2, 27, 40) AS to_address, t3 AS token_id",
)
DECODE_ABI_CHANGED_SQL = _event_sql("resolver", "ABIChanged(bytes32,uint256)", "t1 AS node, t2 AS content_type")
DECODE_AUTHORISATION_CHANGED_SQL = _event_sql(
    "resolver",
    "AuthorisationChanged(bytes32,address,address,bool)",
    "t1 AS node, '0x' || substr(t2, 27, 40) AS owner, '0x' || substr(t3, 27, 40) AS target, "
    "CASE WHEN starts_with(data, '0x') AND length(data) % 2 = 0 AND length(data) >= 66 "
    "THEN right(data, 2) = '01' END AS is_authorised",
)
DECODE_INTERFACE_CHANGED_SQL = _event_sql(
    "resolver",
    "InterfaceChanged(bytes32,bytes4,address)",
    "t1 AS node, t2 AS interface_id, '0x' || substr(w0, 25, 40) AS implementer",
)
DECODE_PUBKEY_CHANGED_SQL = _event_sql(
    "resolver", "PubkeyChanged(bytes32,bytes32,bytes32)", "t1 AS node, w0 AS x, w1 AS y"
)
DECODE_VERSION_CHANGED_SQL = _event_sql(
    "resolver", "VersionChanged(bytes32,uint64)", f"t1 AS node, {_long_sql('w0')} AS new_version"
)
DECODE_NAME_UNWRAPPED_SQL = _event_sql(
    "name_wrapper", "NameUnwrapped(bytes32,address)", "t1 AS node, '0x' || substr(t2, 27, 40) AS owner"
)
DECODE_FUSES_SET_SQL = _event_sql("name_wrapper", "FusesSet(bytes32,uint32)", f"t1 AS node, {_long_sql('w0')} AS fuses")
DECODE_EXPIRY_EXTENDED_SQL = _event_sql(
    "name_wrapper", "ExpiryExtended(bytes32,uint64)", f"t1 AS node, {_long_sql('w0')} AS expiry"
)
DECODE_TRANSFER_SINGLE_SQL = _event_sql(
    "name_wrapper",
    "TransferSingle(address,address,address,uint256,uint256)",
    "'0x' || substr(t1, 27, 40) AS operator, '0x' || substr(t2, 27, 40) AS from_address, "
    "'0x' || substr(t3, 27, 40) AS to_address, '0x' || w0 AS token_id, "
    "CASE WHEN substr(w1, 1, 32) = repeat('0', 32) "
    "AND ('0x' || substr(w1, 33, 32))::UHUGEINT < 100000000000000000000000000000000000000::UHUGEINT "
    "THEN ('0x' || substr(w1, 33, 32))::UHUGEINT::DECIMAL(38,0) END AS amount",
)
DECODE_APPROVAL_FOR_ALL_SQL = _event_sql(
    "name_wrapper",
    "ApprovalForAll(address,address,bool)",
    "'0x' || substr(t1, 27, 40) AS owner, '0x' || substr(t2, 27, 40) AS operator, "
    "CASE WHEN w0 IS NOT NULL THEN w0 = repeat('0', 63) || '1' END AS approved",
)


DECODE_CONTROLLER_VERSIONS_SQL = """
SELECT DISTINCT l.transaction_hash, l.block_number, l.block_timestamp, l.block_hash, l.log_index, l.address,
       s.event_name,
       CASE WHEN regexp_matches(lower(l.topics[2]), '^0x[0-9a-f]{64}$') THEN lower(l.topics[2]) END AS label,
       CASE WHEN s.event_name = 'NameRegistered' AND regexp_matches(lower(l.topics[3]), '^0x[0-9a-f]{64}$')
            THEN '0x' || lower(right(l.topics[3], 40)) END AS owner,
       l.data,
       CASE s.signature WHEN 'NameRegistered(string,bytes32,address,uint256,uint256)' THEN 'v3'
            WHEN 'NameRegistered(string,bytes32,address,uint256,uint256,uint256)' THEN 'v4' ELSE 'both' END AS version
FROM chain_logs l
JOIN contract_catalog c ON l.address = c.contract_address
JOIN event_signatures s ON s.family = c.family AND s.topic0 = l.topics[1]
WHERE c.family = 'controller' AND l.block_timestamp >= c.start_time AND s.event_name IN ('NameRegistered', 'NameRenewed')
"""
