"""Builders of small made-up inputs: a contract catalog, ABI payloads and logs.

Every address, hash and amount built here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from nametrail.sources.tables import TRACE_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2017, 5, 4, tzinfo=UTC)

# made-up contract addresses, one per family
REGISTRY = "0x" + "11" * 20
RESOLVER = "0x" + "22" * 20
OLD_RESOLVER = "0x" + "23" * 20
BASE_REGISTRAR = "0x" + "33" * 20
CONTROLLER_V1 = "0x" + "44" * 20
CONTROLLER_V4 = "0x" + "45" * 20
WRAPPER = "0x" + "55" * 20
PRICE_POOL = "0x" + "66" * 20
FOREIGN = "0x" + "99" * 20

SIGNATURES = [
    ("registry", "NewOwner", "NewOwner(bytes32,bytes32,address)", [("node", 1), ("label", 1), ("owner", 0)]),
    ("registry", "Transfer", "Transfer(bytes32,address)", [("node", 1), ("owner", 0)]),
    ("registry", "NewResolver", "NewResolver(bytes32,address)", [("node", 1), ("resolver", 0)]),
    ("resolver", "AddrChanged", "AddrChanged(bytes32,address)", [("node", 1), ("a", 0)]),
    ("resolver", "AddressChanged", "AddressChanged(bytes32,uint256,bytes)", [("node", 1), ("coinType", 0), ("newAddress", 0)]),
    ("resolver", "TextChanged", "TextChanged(bytes32,string,string)", [("node", 1), ("indexedKey", 1), ("key", 0)]),
    ("resolver", "TextChanged", "TextChanged(bytes32,string,string,string)", [("node", 1), ("indexedKey", 1), ("key", 0), ("value", 0)]),
    ("resolver", "NameChanged", "NameChanged(bytes32,string)", [("node", 1), ("name", 0)]),
    ("resolver", "InterfaceChanged", "InterfaceChanged(bytes32,bytes4,address)", [("node", 1), ("interfaceID", 1), ("implementer", 0)]),
    ("resolver", "AuthorisationChanged", "AuthorisationChanged(bytes32,address,address,bool)", [("node", 1), ("owner", 1), ("target", 1), ("isAuthorised", 0)]),
    ("resolver", "ContenthashChanged", "ContenthashChanged(bytes32,bytes)", [("node", 1), ("hash", 0)]),
    ("base_registrar", "NameMigrated", "NameMigrated(uint256,address,uint256)", [("id", 1), ("owner", 1), ("expires", 0)]),
    ("controller", "NameRegistered", "NameRegistered(string,bytes32,address,uint256,uint256)", [("name", 0), ("label", 1), ("owner", 1), ("cost", 0), ("expires", 0)]),
    ("controller", "NameRegistered", "NameRegistered(string,bytes32,address,uint256,uint256,uint256)", [("name", 0), ("label", 1), ("owner", 1), ("baseCost", 0), ("premium", 0), ("expires", 0)]),
    ("controller", "NameRenewed", "NameRenewed(string,bytes32,uint256,uint256)", [("name", 0), ("label", 1), ("cost", 0), ("expires", 0)]),
    ("name_wrapper", "NameWrapped", "NameWrapped(bytes32,bytes,address,uint32,uint64)", [("node", 1), ("name", 0), ("owner", 1), ("fuses", 0), ("expiry", 0)]),
    ("name_wrapper", "TransferBatch", "TransferBatch(address,address,address,uint256[],uint256[])", [("operator", 1), ("from", 1), ("to", 1), ("ids", 0), ("values", 0)]),
]


def _types(signature: str) -> list[str]:
    return signature[signature.index("(") + 1: -1].split(",")


def word_uint(value: int) -> str:
    return format(value, "064x")


def word_address(address: str) -> str:
    return address[2:].rjust(64, "0")


def topic_address(address: str) -> str:
    return "0x" + word_address(address)


def word_hash(h: str) -> str:
    return h[2:] if h.startswith("0x") else h


def encode(*args) -> str:
    """ABI-encode arguments: ('uint', n), ('address', a), ('bytes32', h), ('bytes', b), ('string', s), ('uint[]', [..])."""
    head, tail = [], []
    offset = 32 * len(args)
    for kind, value in args:
        if kind in ("bytes", "string", "uint[]"):
            if kind == "uint[]":
                body = word_uint(len(value)) + "".join(word_uint(v) for v in value)
            else:
                raw = value.encode() if kind == "string" else value
                padded = raw.hex().ljust(((len(raw) + 31) // 32) * 64, "0")
                body = word_uint(len(raw)) + padded
            head.append(word_uint(offset))
            tail.append(body)
            offset += len(body) // 2
        elif kind == "uint":
            head.append(word_uint(value))
        elif kind == "address":
            head.append(word_address(value))
        else:
            head.append(word_hash(value))
    return "0x" + "".join(head) + "".join(tail)


def traces_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, TRACE_SCHEMA)

