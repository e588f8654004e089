"""Content-hash codecs: which kind of content a resolver record points to.

A stored content hash starts with an unsigned varint codec (multicodec).
Classification is native Spark: the varint (at most nine bytes) is read
with one regular expression and fixed shifts, then mapped through literal
lookups.  Rendering the
payload in the codec's own text form needs base32 and base58, which Spark
lacks; that small helper runs as an Arrow UDF, and only over the distinct
stored values.
"""

from __future__ import annotations

import base64
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# codec (hex, no leading zeros) -> kind, in the resolver contracts' own naming
DECODED_TYPES = {
    "e3": "ipfs",
    "172": "ipns",
    "e4": "swarm",
    "e5": "skynet",
    "1bc": "onion",
    "1bd": "onion3",
    "1b8": "arweave",
}

# codec (hex, no leading zeros) -> kind, in the multicodec table's naming
CONTENT_TYPES = {
    "e3": "ipfs",
    "e4": "swarm",
    "e5": "ipns",
    "1bc": "onion",
    "1bd": "onion3",
    "b19910": "skynet",
    "b29910": "arweave",
}

MAX_VARINT_BYTES = 9


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def codec(raw_hex: Column) -> Column:
    """The leading varint of hex bytes (no 0x) as lower-case hex; null for odd length.

    The varint runs to the first byte below 0x80, over at most nine bytes;
    its length comes from one regular expression, then each byte's seven
    bits are shifted into place.
    """
    lower = F.lower(raw_hex)
    nbytes = (F.length(lower) / 2).cast("int")
    prefix = F.regexp_extract(lower, r"^((?:[89a-f][0-9a-f]){0,8}[0-7][0-9a-f])", 1)
    used = F.when(prefix != "", F.length(prefix) / 2).otherwise(F.least(nbytes, F.lit(MAX_VARINT_BYTES)))
    value = F.lit(0).cast("bigint")
    for i in range(MAX_VARINT_BYTES):
        byte = F.conv(F.substring(lower, 2 * i + 1, 2), 16, 10).cast("bigint")
        value = value + F.when(used > i, F.shiftleft(byte.bitwiseAND(127), 7 * i)).otherwise(F.lit(0))
    ok = (F.length(lower) % 2 == 0) & (nbytes > 0) & lower.rlike("^[0-9a-f]*$")
    return F.when(ok, F.lower(F.hex(value)))


def decoded_type(raw_hex: Column, codec_hex: Column) -> Column:
    """Kind in the resolvers' own naming, 'unknown_<codec>' otherwise."""
    cid_v1 = (codec_hex == "1") & (F.lower(F.substring(raw_hex, 3, 4)) == "1220") & (F.length(raw_hex) > 6)
    return F.coalesce(
        _lookup(DECODED_TYPES, codec_hex),
        F.when(cid_v1, F.lit("ipfs")),
        F.concat(F.lit("unknown_"), codec_hex),
    )


def content_type(codec_hex: Column) -> Column:
    """Kind in multicodec naming; null for codecs outside the table."""
    return _lookup(CONTENT_TYPES, codec_hex)


_B58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _base58(data: bytes) -> str:
    num = int.from_bytes(data, "big")
    out = ""
    while num > 0:
        num, rem = divmod(num, 58)
        out = _B58[rem] + out
    return out


def _base32_lower(data: bytes) -> str:
    return base64.b32encode(data).decode("ascii").rstrip("=").lower()


def _base64url(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode("ascii").rstrip("=")


#: How each kind of content writes its payload.
PAYLOAD_TEXT = {
    "ipfs": lambda payload: f"1220{payload.hex()}",
    "ipns": lambda payload: f"k51q{_base58(payload)}",
    "swarm": bytes.hex,
    "skynet": _base64url,
    "arweave": _base64url,
    "onion": lambda payload: re.sub(r"[^ -~]", "", payload.decode("latin-1")),
    "onion3": lambda payload: f"{_base32_lower(payload)}.onion",
}
_VARINT = re.compile(rb"[\x80-\xff]{0,%d}[\x00-\x7f]|[\x80-\xff]{1,%d}" % (MAX_VARINT_BYTES - 1, MAX_VARINT_BYTES))


def render(raw_hex: str | None) -> tuple[str | None, str | None]:
    """(decoded text, kind) of one stored content hash, in the resolvers' naming."""
    if not raw_hex:
        return None, None
    try:
        data = bytes.fromhex(raw_hex)
    except ValueError as err:
        return None, f"error: {err}"
    found = _VARINT.match(data)
    digits = found[0] if found else b""
    codec = format(sum((digit & 127) << 7 * place for place, digit in enumerate(digits)), "x")
    if codec in DECODED_TYPES:
        kind = DECODED_TYPES[codec]
        return PAYLOAD_TEXT[kind](data[len(digits) :]), kind
    if re.match(rb"\x12\x20.", data[len(digits) :], re.S) and codec == "1":
        return f"ba{_base32_lower(data)}", "ipfs"
    return f"0x{raw_hex}", f"unknown_{codec}"


DECODED_SCHEMA = StructType([StructField("decoded", StringType()), StructField("content_type", StringType())])


@pandas_udf(DECODED_SCHEMA)
def decode_contenthash(raw_hex: pd.Series) -> pd.DataFrame:
    """Struct of (decoded, content_type) for each stored content hash."""
    rendered = [render(None if pd.isna(v) else v) for v in raw_hex]
    return pd.DataFrame(rendered, columns=["decoded", "content_type"], index=raw_hex.index)
