"""Decoders on made-up logs, including hostile payloads."""

from __future__ import annotations

from nametrail.operators import decode
from nametrail.sources.extract import tracked_logs
from tests import builders as b


def test_fixture_payload_layout_is_six_words():
    payload = b.encode(("string", "url"), ("string", "hi"))
    assert len(payload) == 2 + 6 * 64
    assert payload[2:66].endswith("40") and payload[66:130].endswith("80")
