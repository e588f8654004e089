"""The catalog-wide decoder agrees with the typed decoders on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from nametrail.plans import decoding

CHECKS = [
    ("AddrChanged", decoding.decode_addr_changed, {"node": "node", "a": "addr"}),
    ("NewOwner", decoding.decode_new_owner, {"node": "parent_node", "label": "label_hash", "owner": "owner"}),
    ("NameChanged", decoding.decode_name_changed, {"name": "name"}),
    ("TextChanged", decoding.decode_text_changed, {"key": "text_key", "value": "text_value"}),
    ("ContenthashChanged", decoding.decode_contenthash_changed, {}),
    ("NameRenewed", decoding.decode_base_renewed, {"expires": "expires"}),
    ("NameWrapped", decoding.decode_name_wrapped, {"owner": "owner", "fuses": "fuses", "expiry": "expiry"}),
    ("TransferSingle", decoding.decode_transfer_single, {"operator": "operator", "value": "amount"}),
]


def test_catalog_decoder_matches_typed_decoders(spark, sf001):
    everything = decoding.decode_all_events(spark, sf001).cache()
    for event, typed, fields in CHECKS:
        typed_rows = typed(spark, sf001)
        family = typed_rows.select("contract_address").limit(1).collect()
        generic = everything.where(F.col("event_name") == event)
        keys = typed_rows.select("transaction_hash", "log_index")
        assert generic.join(keys, ["transaction_hash", "log_index"], "left_semi").count() == typed_rows.count(), event
        joined = generic.join(typed_rows, ["transaction_hash", "log_index"])
        for param, column in fields.items():
            mismatched = joined.where(
                ~F.coalesce(F.col("params")[param] == F.col(column).cast("string"),
                            F.col("params")[param].isNull() & F.col(column).isNull())
            )
            assert mismatched.count() == 0, (event, param, mismatched.select("params", column).limit(3).collect(), family)
    everything.unpersist()
