"""Queries compared with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from nametrail.plans import decoding, production, records, refresh
from tests.conftest import rows_of

TABLES = [
    "chain_logs",
    "call_traces",
    "chain_transactions",
    "hash_preimages",
    "pool_syncs",
    "daily_prices",
    "contract_catalog",
    "event_signatures",
]

CASES = [
    (decoding.decode_new_owner, decoding.DECODE_NEW_OWNER_SQL),
    (decoding.decode_addr_changed, decoding.DECODE_ADDR_CHANGED_SQL),
    (decoding.decode_base_renewed, decoding.DECODE_BASE_RENEWED_SQL),
    (decoding.decode_registry_transfer, decoding.DECODE_REGISTRY_TRANSFER_SQL),
    (decoding.decode_new_resolver, decoding.DECODE_NEW_RESOLVER_SQL),
    (decoding.decode_new_ttl, decoding.DECODE_NEW_TTL_SQL),
    (decoding.decode_name_migrated, decoding.DECODE_NAME_MIGRATED_SQL),
    (decoding.decode_base_registered, decoding.DECODE_BASE_REGISTERED_SQL),
    (decoding.decode_base_transfer, decoding.DECODE_BASE_TRANSFER_SQL),
    (decoding.decode_abi_changed, decoding.DECODE_ABI_CHANGED_SQL),
    (decoding.decode_authorisation_changed, decoding.DECODE_AUTHORISATION_CHANGED_SQL),
    (decoding.decode_interface_changed, decoding.DECODE_INTERFACE_CHANGED_SQL),
    (decoding.decode_pubkey_changed, decoding.DECODE_PUBKEY_CHANGED_SQL),
    (decoding.decode_version_changed, decoding.DECODE_VERSION_CHANGED_SQL),
    (decoding.decode_name_unwrapped, decoding.DECODE_NAME_UNWRAPPED_SQL),
    (decoding.decode_fuses_set, decoding.DECODE_FUSES_SET_SQL),
    (decoding.decode_expiry_extended, decoding.DECODE_EXPIRY_EXTENDED_SQL),
    (decoding.decode_transfer_single, decoding.DECODE_TRANSFER_SINGLE_SQL),
    (decoding.decode_approval_for_all, decoding.DECODE_APPROVAL_FOR_ALL_SQL),
    (decoding.decode_controller_versions, decoding.DECODE_CONTROLLER_VERSIONS_SQL),
    (records.current_node_resolvers, records.CURRENT_NODE_RESOLVERS_SQL),
    (records.current_pubkeys, records.CURRENT_PUBKEYS_SQL),
    (records.current_abis, records.CURRENT_ABIS_SQL),
    (records.current_interfaces, records.CURRENT_INTERFACES_SQL),
    (records.current_authorisations, records.CURRENT_AUTHORISATIONS_SQL),
    (records.dedupe_new_owner_events, records.DEDUPE_NEW_OWNER_EVENTS_SQL),
    (records.current_eth_addresses, records.CURRENT_ETH_ADDRESSES_SQL),
    (records.resolved_addresses, records.RESOLVED_ADDRESSES_SQL),
    (records.resolver_activity, records.RESOLVER_ACTIVITY_SQL),
    (refresh.extract_tracked_logs, refresh.EXTRACT_TRACKED_LOGS_SQL),
    (production.contract_interactions, production.CONTRACT_INTERACTIONS_SQL),
    (production.eth_usd_ticks_job, production.ETH_USD_TICKS_SQL),
    (production.load_label_dictionary, production.LOAD_LABEL_DICTIONARY_SQL),
    (production.price_at_registration, production.PRICE_AT_REGISTRATION_SQL),
    (production.registrations_with_daily_price, production.REGISTRATIONS_WITH_DAILY_PRICE_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, duck, query, sql):
    got = query(spark, sf001)
    expected = duck.execute(sql).fetchall()
    columns = [d[0] for d in duck.description]
    assert got.columns == columns
    assert rows_of(got.collect()) == rows_of(expected)
