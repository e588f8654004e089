"""Event decoders: one typed table per event kind, plus a catalog-driven decoder.

Every decoder filters the tracked logs of one family on topic0, keeps one row
per log identity and projects typed fields with the expressions of
:mod:`nametrail.functions.abi`.  Signatures come from the catalog, so a
decoder is a filter and a projection that Spark compiles into one stage; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nametrail.functions import abi
from nametrail.sources.catalog import Catalog, Signature
from nametrail.sources.extract import distinct_logs, with_topic0

POSITION = ["block_number", "block_timestamp", "transaction_hash", "log_index"]

def _data() -> Column:
    return F.col("data")


def _topics() -> Column:
    return F.col("topics")



def w(i: int) -> Column:
    return abi.word(_data(), i)


def t_hash(i: int) -> Column:
    return abi.topic_hash(_topics(), i)


def t_addr(i: int) -> Column:
    return abi.topic_address(_topics(), i)


def _events(
    tracked: DataFrame, catalog: Catalog, family: str, signatures: list[str], dynamic_slots=()
) -> DataFrame:
    """Distinct logs of the given signatures, with dynamic values located.

    For each slot in ``dynamic_slots`` the columns ``_d{slot}_pos`` and
    ``_d{slot}_len`` locate the dynamic value whose offset is in that word.
    """
    topic0s = [catalog.signature(family, s).topic0 for s in signatures]
    rows = with_topic0(tracked.where(F.col("family") == family), topic0s)
    for slot in dynamic_slots:
        rows = abi.with_dynamic(rows, slot, f"_d{slot}")
    return rows


def _string(slot: int) -> Column:
    return abi.utf8_text(abi.dynamic_hex(f"_d{slot}"))


def _hex(slot: int) -> Column:
    return abi.dynamic_hex(f"_d{slot}")


def _project(rows: DataFrame, *fields: Column, distinct: bool = True) -> DataFrame:
    """Decoded fields, one row per log identity unless ``distinct`` is off.

    Copies are removed after decoding; the aggregation also keeps later
    filters on decoded fields from being pushed into the decoding steps.
    Callers that pick the latest event per key can switch it off, since
    identical copies cannot change their result: that saves a shuffle, and
    the fields then come out of a one-row generator, which stops filter
    pushdown just as well.
    """
    if distinct:
        return distinct_logs(rows.select(*POSITION, F.col("address").alias("contract_address"), *fields))
    record = F.struct(*[F.col(c) for c in POSITION], F.col("address").alias("contract_address"), *fields)
    return rows.select(F.inline(F.array(record)))


# registry ---------------------------------------------------------------------


def new_owner(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "registry", ["NewOwner(bytes32,bytes32,address)"])
    return _project(
        rows,
        t_hash(1).alias("parent_node"),
        t_hash(2).alias("label_hash"),
        abi.as_address(w(0)).alias("owner"),
        distinct=distinct,
    )


def registry_transfer(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "registry", ["Transfer(bytes32,address)"])
    return _project(rows, t_hash(1).alias("node"), abi.as_address(w(0)).alias("owner"), distinct=distinct)


def new_resolver(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "registry", ["NewResolver(bytes32,address)"])
    return _project(rows, t_hash(1).alias("node"), abi.as_address(w(0)).alias("resolver"), distinct=distinct)


def new_ttl(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "registry", ["NewTTL(bytes32,uint64)"])
    return _project(rows, t_hash(1).alias("node"), abi.uint_long(w(0)).alias("ttl"), distinct=distinct)


# base registrar -----------------------------------------------------------------


def _base_registration(tracked: DataFrame, catalog: Catalog, signature: str, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "base_registrar", [signature])
    return _project(
        rows,
        t_hash(1).alias("label_hash"),
        t_addr(2).alias("owner"),
        abi.uint_long(w(0)).alias("expires"),
        distinct=distinct,
    )


def name_migrated(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    return _base_registration(tracked, catalog, "NameMigrated(uint256,address,uint256)", distinct)


def base_registered(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    return _base_registration(tracked, catalog, "NameRegistered(uint256,address,uint256)", distinct)


def base_renewed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "base_registrar", ["NameRenewed(uint256,uint256)"])
    return _project(rows, t_hash(1).alias("label_hash"), abi.uint_long(w(0)).alias("expires"), distinct=distinct)


def base_transfer(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "base_registrar", ["Transfer(address,address,uint256)"])
    return _project(
        rows,
        t_addr(1).alias("from_address"),
        t_addr(2).alias("to_address"),
        t_hash(3).alias("token_id"),
        distinct=distinct,
    )


REGISTRAR_EVENTS = {
    "NameRegistered(uint256,address,uint256)": "registered",
    "NameRenewed(uint256,uint256)": "renewed",
    "NameMigrated(uint256,address,uint256)": "migrated",
}


def registrar_topics(catalog: Catalog) -> dict[str, str]:
    """topic0 of the registrar's registrations, renewals and migrations, with a short name for each."""
    return {catalog.signature("base_registrar", text).topic0: name for text, name in REGISTRAR_EVENTS.items()}


def registrar_events(logs: DataFrame, catalog: Catalog) -> DataFrame:
    """Registrations, renewals and migrations in one table; renewals have no owner.

    ``logs`` holds no repeated deliveries and only these events.
    """
    kinds = registrar_topics(catalog)
    event = F.try_element_at(F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair)), F.get(_topics(), 0))
    return logs.select(
        event.alias("event"),
        *POSITION,
        F.col("address").alias("contract_address"),
        t_hash(1).alias("label_hash"),
        F.when(event != "renewed", t_addr(2)).alias("owner"),
        abi.uint_long(w(0)).alias("expires"),
    )


# controllers --------------------------------------------------------------------

REGISTERED_V1 = "NameRegistered(string,bytes32,address,uint256,uint256)"
REGISTERED_V2 = "NameRegistered(string,bytes32,address,uint256,uint256,uint256)"


def _to_eth(wei: Column) -> Column:
    return wei.cast("double") / F.lit(1e18)


def controller_registered(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    """Both NameRegistered layouts: one cost, or base cost plus premium."""
    rows = _events(tracked, catalog, "controller", [REGISTERED_V1, REGISTERED_V2], [0])
    split = F.get(_topics(), 0) == catalog.signature("controller", REGISTERED_V2).topic0
    base_wei = abi.uint_decimal(w(1))
    premium_wei = abi.uint_decimal(w(2))
    total_wei = F.try_add(base_wei, premium_wei)
    return _project(
        rows,
        t_hash(1).alias("label_hash"),
        t_addr(2).alias("owner"),
        _string(0).alias("name"),
        F.when(split, _to_eth(total_wei)).otherwise(abi.wei_to_eth(w(1))).alias("cost"),
        F.when(split, _to_eth(base_wei)).alias("base_cost"),
        F.when(split, _to_eth(premium_wei)).alias("premium"),
        F.when(split, abi.uint_long(w(3))).otherwise(abi.uint_long(w(2))).alias("expires"),
        catalog.lookup(F.col("address"), "version", "controller").cast("bigint").alias("controller_version"),
        distinct=distinct,
    )


def controller_renewed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "controller", ["NameRenewed(string,bytes32,uint256,uint256)"], [0])
    return _project(
        rows,
        t_hash(1).alias("label_hash"),
        _string(0).alias("name"),
        abi.wei_to_eth(w(1)).alias("cost"),
        abi.uint_long(w(2)).alias("expires"),
        distinct=distinct,
    )


def controller_versions(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    """Controller registrations and renewals tagged by payload layout, data kept raw.

    ``version`` is 'v3' for the five-parameter registration, 'v4' for the
    six-parameter one and 'both' for renewals, which all controllers emit
    alike; ``owner`` is set for registrations only.
    """
    renewed = "NameRenewed(string,bytes32,uint256,uint256)"
    rows = _events(tracked, catalog, "controller", [REGISTERED_V1, REGISTERED_V2, renewed])
    topic0 = F.get(_topics(), 0)
    version = (
        F.when(topic0 == catalog.signature("controller", REGISTERED_V1).topic0, "v3")
        .when(topic0 == catalog.signature("controller", REGISTERED_V2).topic0, "v4")
        .otherwise("both")
    )
    return _project(
        rows,
        F.col("block_hash"),
        F.when(version == "both", "NameRenewed").otherwise("NameRegistered").alias("event_name"),
        t_hash(1).alias("label_hash"),
        F.when(version != "both", t_addr(2)).alias("owner"),
        _data().alias("data"),
        version.alias("version"),
        distinct=distinct,
    )


# resolvers -----------------------------------------------------------------------


def abi_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["ABIChanged(bytes32,uint256)"])
    return _project(rows, t_hash(1).alias("node"), t_hash(2).alias("content_type"), distinct=distinct)


def addr_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["AddrChanged(bytes32,address)"])
    return _project(rows, t_hash(1).alias("node"), abi.as_address(w(0)).alias("addr"), distinct=distinct)


def address_changed(
    tracked: DataFrame, catalog: Catalog, distinct: bool = True, compat: bool = False
) -> DataFrame:
    """Per-coin addresses as the exact stored bytes.

    ``compat`` keeps the length word and padding in ``new_address``, the
    layout some reports expect (there a cleared address is not recognised).
    """
    rows = _events(tracked, catalog, "resolver", ["AddressChanged(bytes32,uint256,bytes)"], [1])
    exact = F.concat(F.lit("0x"), _hex(1))
    padded = F.concat(F.lit("0x"), _data().substr(F.col("_d1_pos") - abi.WORD, F.length(_data())))
    return _project(
        rows,
        t_hash(1).alias("node"),
        abi.uint_long(w(0)).alias("coin_type"),
        (padded if compat else exact).alias("new_address"),
        _data().alias("raw_data"),
        distinct=distinct,
    )


def authorisation_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["AuthorisationChanged(bytes32,address,address,bool)"])
    return _project(
        rows,
        t_hash(1).alias("node"),
        t_addr(2).alias("owner"),
        t_addr(3).alias("target"),
        abi.last_byte_is_one(_data()).alias("is_authorised"),
        distinct=distinct,
    )


def contenthash_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["ContenthashChanged(bytes32,bytes)"], [0])
    return _project(
        rows,
        t_hash(1).alias("node"),
        _data().alias("content_hash"),
        F.nullif(_hex(0), F.lit("")).alias("raw_contenthash"),
        distinct=distinct,
    )


def interface_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["InterfaceChanged(bytes32,bytes4,address)"])
    return _project(
        rows,
        t_hash(1).alias("node"),
        t_hash(2).alias("interface_id"),
        abi.as_address(w(0)).alias("implementer"),
        distinct=distinct,
    )


def name_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["NameChanged(bytes32,string)"], [0])
    return _project(rows, t_hash(1).alias("node"), _string(0).alias("name"), distinct=distinct)


def pubkey_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["PubkeyChanged(bytes32,bytes32,bytes32)"])
    return _project(rows, t_hash(1).alias("node"), w(0).alias("x"), w(1).alias("y"), distinct=distinct)


TEXT_V3 = "TextChanged(bytes32,string,string)"
TEXT_V4 = "TextChanged(bytes32,string,string,string)"


def text_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    """Both TextChanged versions; only v4 carries the value."""
    rows = _events(tracked, catalog, "resolver", [TEXT_V3, TEXT_V4], [0, 1])
    is_v4 = F.get(_topics(), 0) == catalog.signature("resolver", TEXT_V4).topic0
    return _project(
        rows,
        t_hash(1).alias("node"),
        F.when(is_v4, "v4").otherwise("v3").alias("version"),
        t_hash(2).alias("indexed_key"),
        _string(0).alias("text_key"),
        F.when(is_v4, _string(1)).alias("text_value"),
        distinct=distinct,
    )


def version_changed(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "resolver", ["VersionChanged(bytes32,uint64)"])
    return _project(rows, t_hash(1).alias("node"), abi.uint_long(w(0)).alias("new_version"), distinct=distinct)


# name wrapper --------------------------------------------------------------------


def dns_name(hex_digits: Column) -> Column:
    """A DNS wire-format name (length-prefixed labels, zero byte last) as text.

    Walks the bytes once with ``aggregate``; labels are decoded as UTF-8 and
    joined by '.'.  Null when a label runs past the end, bytes follow the
    terminating zero, or there is no terminator.
    """
    nbytes = (F.length(hex_digits) / 2).cast("int")

    def byte_at(i: Column) -> Column:
        return F.conv(hex_digits.substr(i * 2 + 1, F.lit(2)), 16, 10).cast("int")

    start = F.struct(
        F.lit(0).alias("next"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(False).alias("done"),
        F.lit(False).alias("bad"),
    )

    def step(acc: Column, i: Column) -> Column:
        size = byte_at(i)
        at_label = ~acc["done"] & ~acc["bad"] & (i == acc["next"])
        label_fits = i + size < nbytes
        label = abi.utf8_text(hex_digits.substr(i * 2 + 3, size * 2))
        return F.struct(
            F.when(at_label & (size > 0), i + size + 1).otherwise(acc["next"]).alias("next"),
            F.when(at_label & (size > 0) & label_fits, F.array_append(acc["labels"], label))
            .otherwise(acc["labels"])
            .alias("labels"),
            (acc["done"] | (at_label & (size == 0))).alias("done"),
            (acc["bad"] | acc["done"] | (at_label & (size > 0) & ~label_fits)).alias("bad"),
        )

    walked = F.aggregate(F.sequence(F.lit(0), F.greatest(nbytes - 1, F.lit(0))), start, step)
    return F.when(
        (nbytes > 0) & walked["done"] & ~walked["bad"], F.array_join(walked["labels"], ".")
    )


def name_wrapped(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    """NameWrapped in both deployed layouts, chosen by the number of topics.

    Three topics: owner indexed, data holds name offset, fuses, expiry.  Two
    topics: owner is the second data word, fuses and expiry follow it.
    """
    rows = _events(tracked, catalog, "name_wrapper", ["NameWrapped(bytes32,bytes,address,uint32,uint64)"], [0])
    owner_in_data = F.size(_topics()) == 2
    return _project(
        rows,
        t_hash(1).alias("node"),
        F.when(owner_in_data, abi.as_address(w(1))).otherwise(t_addr(2)).alias("owner"),
        dns_name(_hex(0)).alias("name"),
        F.when(owner_in_data, abi.uint_long(w(2))).otherwise(abi.uint_long(w(1))).alias("fuses"),
        F.when(owner_in_data, abi.uint_long(w(3))).otherwise(abi.uint_long(w(2))).alias("expiry"),
        distinct=distinct,
    )


def name_unwrapped(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "name_wrapper", ["NameUnwrapped(bytes32,address)"])
    return _project(rows, t_hash(1).alias("node"), t_addr(2).alias("owner"), distinct=distinct)


def fuses_set(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "name_wrapper", ["FusesSet(bytes32,uint32)"])
    return _project(rows, t_hash(1).alias("node"), abi.uint_long(w(0)).alias("fuses"), distinct=distinct)


def expiry_extended(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "name_wrapper", ["ExpiryExtended(bytes32,uint64)"])
    return _project(rows, t_hash(1).alias("node"), abi.uint_long(w(0)).alias("expiry"), distinct=distinct)


def transfer_single(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(
        tracked, catalog, "name_wrapper", ["TransferSingle(address,address,address,uint256,uint256)"]
    )
    return _project(
        rows,
        t_addr(1).alias("operator"),
        t_addr(2).alias("from_address"),
        t_addr(3).alias("to_address"),
        abi.as_hash(w(0)).alias("token_id"),
        abi.uint_decimal(w(1)).alias("amount"),
        distinct=distinct,
    )


def transfer_batch(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(
        tracked, catalog, "name_wrapper", ["TransferBatch(address,address,address,uint256[],uint256[])"], [0, 1]
    )
    return _project(
        rows,
        t_addr(1).alias("operator"),
        t_addr(2).alias("from_address"),
        t_addr(3).alias("to_address"),
        F.transform(abi.dynamic_words("_d0"), abi.as_hash).alias("token_ids"),
        F.transform(abi.dynamic_words("_d1"), abi.uint_decimal).alias("amounts"),
        distinct=distinct,
    )


def approval_for_all(tracked: DataFrame, catalog: Catalog, distinct: bool = True) -> DataFrame:
    rows = _events(tracked, catalog, "name_wrapper", ["ApprovalForAll(address,address,bool)"])
    return _project(
        rows,
        t_addr(1).alias("owner"),
        t_addr(2).alias("operator"),
        abi.word_equals_one(w(0)).alias("approved"),
        distinct=distinct,
    )


# catalog-driven decoding of everything --------------------------------------------

def layouts(sig: Signature) -> list[tuple[str, list[tuple[str, str, bool, int]]]]:
    """Ways to read a signature's parameters, keyed by a layout suffix.

    Indexed parameters come from topics[1..] in order, the others from data
    words in ABI order.  NameWrapped is also emitted with the owner in data
    (two topics); that layout is keyed ``/2``.
    """
    def layout(indexed_names):
        out, t, d = [], 1, 0
        for p in sig.params:
            if p.indexed and p.name in indexed_names:
                out.append((p.name, p.type, True, t))
                t += 1
            else:
                out.append((p.name, p.type, False, d))
                d += 1
        return out

    indexed = [p.name for p in sig.indexed]
    ways = [("", layout(indexed))]
    if sig.event_name == "NameWrapped":
        ways.append(("/2", layout([n for n in indexed if n != "owner"])))
    return ways


def _render(ptype: str, in_topic: bool, idx: int) -> Column:
    """A parameter's value as text, by its ABI type and where it is stored."""
    if in_topic:
        wd = abi.topic_word(_topics(), idx)
        if ptype in ("string", "bytes") or ptype.endswith("[]"):
            return abi.as_hash(wd)  # indexed dynamic values are stored as their hash
    else:
        wd = w(idx)
        if ptype == "string":
            return abi.utf8_text(abi.dynamic_hex(f"_d{idx}"))
        if ptype == "bytes":
            return F.concat(F.lit("0x"), abi.dynamic_hex(f"_d{idx}"))
        if ptype.endswith("[]"):
            return F.to_json(F.transform(abi.dynamic_words(f"_d{idx}"), abi.uint_text))
    if ptype == "address":
        return abi.as_address(wd)
    if ptype == "bool":
        return F.when(wd.isNotNull(), F.when(wd == "0" * 63 + "1", "true").otherwise("false"))
    if ptype.startswith("uint"):
        return abi.uint_text(wd)
    if ptype.startswith("bytes"):
        return F.concat(F.lit("0x"), F.substring(wd, 1, 2 * int(ptype[5:])))
    raise ValueError(f"unsupported ABI type {ptype}")


def all_events(tracked: DataFrame, catalog: Catalog, families=None) -> DataFrame:
    """Every tracked log of a known event of its family, with named parameters.

    ``params`` maps each parameter name to its value rendered as text by its
    ABI type; ``families`` optionally restricts the decoding to some
    contract families.  Each (position, type) rendering that the catalog uses is one
    column, computed only for rows whose signature needs it; the map of a
    signature then just names those columns.  Unknown topics and foreign
    contracts are dropped.
    """
    sigs = [s for s in catalog.signatures if s.kind == "event" and s.family != "price_pool"]
    if families is not None:
        wanted = (families,) if isinstance(families, str) else tuple(families)
        sigs = [s for s in sigs if s.family in wanted]
    topic0 = F.get(_topics(), 0)
    known = F.lit(False)
    name_pairs, text_pairs = [], []
    usages: dict[tuple[bool, int, str], list[str]] = {}
    ways: list[tuple[str, list[tuple[str, str, bool, int]]]] = []
    for s in sigs:
        known = known | ((topic0 == s.topic0) & (F.col("family") == s.family))
        name_pairs += [F.lit(s.topic0), F.lit(s.event_name)]
        text_pairs += [F.lit(s.topic0), F.lit(s.signature)]
        for suffix, params in layouts(s):
            ways.append((s.topic0 + suffix, params))
            for _, ptype, in_topic, idx in params:
                usages.setdefault((in_topic, idx, ptype), []).append(s.topic0 + suffix)
    # copies are removed before decoding: the shuffle then spreads the decoding
    # over all tasks, and nothing downstream filters on decoded values
    rows = distinct_logs(with_topic0(tracked, [s.topic0 for s in sigs]).where(known))
    dynamic = sorted({i for (t, i, p) in usages if not t and (p in ("string", "bytes") or p.endswith("[]"))})
    for slot in dynamic:
        rows = abi.with_dynamic(rows, slot, f"_d{slot}")
    wrapped = [s.topic0 for s in sigs if s.event_name == "NameWrapped"]
    rows = rows.withColumn(
        "_layout", F.concat(topic0, F.when(topic0.isin(wrapped) & (F.size(_topics()) == 2), "/2").otherwise(""))
    )
    column_of = {}
    for n, (usage, keys) in enumerate(sorted(usages.items())):
        column_of[usage] = n
        rows = rows.withColumn(f"_v{n}", F.when(F.col("_layout").isin(keys), _render(usage[2], usage[0], usage[1])))
    # per layout: parameter names and the positions of their rendered values
    name_lists, index_lists = [], []
    for key, plist in ways:
        name_lists += [F.lit(key), F.array(*[F.lit(p[0]) for p in plist])]
        index_lists += [F.lit(key), F.array(*[F.lit(column_of[(p[2], p[3], p[1])] + 1) for p in plist])]
    values = F.array(*[F.col(f"_v{n}").cast("string") for n in range(len(column_of))])
    positions = F.try_element_at(F.create_map(*index_lists), F.col("_layout"))
    params = F.map_from_arrays(
        F.try_element_at(F.create_map(*name_lists), F.col("_layout")),
        F.transform(positions, lambda i: F.element_at(values, i)),
    )
    return rows.select(
        *POSITION,
        F.col("address").alias("contract_address"),
        "family",
        F.try_element_at(F.create_map(*name_pairs), topic0).alias("event_name"),
        F.try_element_at(F.create_map(*text_pairs), topic0).alias("signature"),
        params.alias("params"),
    )
