"""The contract and event catalog.

``contract_catalog`` (one row per tracked contract) and ``event_signatures``
(one row per event or call signature) are small configuration tables.  They
are read once on the driver and turned into literal predicates and lookups, so that scans of the log table
get ``address IN (...)`` pushed into the Parquet reader and no join against
the catalog is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# contract families whose logs are extracted (the price pool is read from pool_syncs)
LOG_FAMILIES = (
    "registry",
    "resolver",
    "base_registrar",
    "controller",
    "name_wrapper",
    "legacy_registrar",
)


@dataclass(frozen=True)
class Contract:
    address: str
    family: str
    name: str
    version: int
    start_time: dt.datetime
    read_traces: bool


@dataclass(frozen=True)
class Param:
    name: str
    type: str
    indexed: bool


@dataclass(frozen=True)
class Signature:
    topic0: str
    family: str
    event_name: str
    kind: str
    signature: str
    params: tuple[Param, ...]

    @property
    def indexed(self) -> list[Param]:
        return [p for p in self.params if p.indexed]

    @property
    def unindexed(self) -> list[Param]:
        return [p for p in self.params if not p.indexed]


@dataclass(frozen=True)
class Catalog:
    contracts: tuple[Contract, ...]
    signatures: tuple[Signature, ...]

    @classmethod
    def from_frames(cls, contracts: DataFrame, signatures: DataFrame) -> "Catalog":
        crow = contracts.collect()
        srow = signatures.collect()
        return cls(
            tuple(
                Contract(
                    r["contract_address"].lower(),
                    r["family"],
                    r["contract_name"],
                    int(r["version"]),
                    r["start_time"],
                    bool(r["read_traces"]),
                )
                for r in crow
            ),
            tuple(
                Signature(
                    r["topic0"].lower(),
                    r["family"],
                    r["event_name"],
                    r["kind"],
                    r["signature"],
                    tuple(Param(p["name"], p["type"], bool(p["indexed"])) for p in r["params"]),
                )
                for r in srow
            ),
        )

    def contracts_of(self, families) -> list[Contract]:
        if isinstance(families, str):
            families = (families,)
        return [c for c in self.contracts if c.family in families]

    def addresses(self, families) -> list[str]:
        return sorted(c.address for c in self.contracts_of(families))

    def signature(self, family: str, signature: str) -> Signature:
        for s in self.signatures:
            if s.family == family and s.signature == signature:
                return s
        raise KeyError(f"no signature {signature} in family {family}")

    def events_of(self, families) -> list[Signature]:
        if isinstance(families, str):
            families = (families,)
        return [s for s in self.signatures if s.family in families and s.kind == "event"]

    def call(self, family: str, name: str) -> Signature:
        for s in self.signatures:
            if s.family == family and s.kind == "call" and s.event_name == name:
                return s
        raise KeyError(f"no call {name} in family {family}")

    @cached_property
    def by_address(self) -> dict[str, Contract]:
        return {c.address: c for c in self.contracts}

    def lookup(self, address: Column, field: str, families) -> Column:
        """A per-contract attribute looked up from a literal map on address."""
        pairs = []
        for c in self.contracts_of(families):
            pairs += [F.lit(c.address), F.lit(getattr(c, field))]
        if not pairs:
            return F.lit(None)
        return F.try_element_at(F.create_map(*pairs), address)

    def min_start(self, families) -> dt.datetime:
        return min(c.start_time for c in self.contracts_of(families))
