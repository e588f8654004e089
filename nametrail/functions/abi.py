"""Column expressions that read ABI-encoded event fields.

A log carries its indexed parameters in ``topics`` and the rest in ``data``,
a ``0x``-prefixed hex string of 32-byte words.  Every helper here is a plain
Spark expression, so decoding stays inside whole-stage code generation and
the optimizer can prune and push down around it.

Any log may be hostile: short data, odd-length hex, offsets or lengths far
beyond the payload, integers wider than any Spark type.  Each helper checks
bounds before doing arithmetic, so a bad field becomes null instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 64  # hex digits per 32-byte word
ZERO_ADDRESS = "0x" + "0" * 40
# 10**38 as 32 hex digits: the smallest value that no longer fits decimal(38,0)
_DECIMAL38_LIMIT_HEX = "4b3b4ca85a86c47a098a224000000000"
TWO_POW_64 = 18446744073709551616


def data_ok(data: Column) -> Column:
    """Data is usable only when it is 0x-prefixed and of even length."""
    return data.startswith("0x") & (F.length(data) % 2 == 0)


def word(data: Column, i: int) -> Column:
    """The i-th 32-byte word of data as 64 hex digits, null when missing."""
    return F.when(
        data_ok(data) & (F.length(data) >= 2 + WORD * (i + 1)),
        F.substring(data, 3 + WORD * i, WORD),
    )


def topic(topics: Column, i: int) -> Column:
    """topics[i] as stored, null when absent."""
    return F.get(topics, i)


def topic_word(topics: Column, i) -> Column:
    """topics[i] as 64 hex digits without 0x, null unless it is a full word."""
    t = F.lower(F.get(topics, i))
    return F.when(t.rlike("^0x[0-9a-f]{64}$"), F.substring(t, 3, WORD))


def as_hash(w: Column) -> Column:
    return F.concat(F.lit("0x"), w)


def as_address(w: Column) -> Column:
    """An address is 0x plus the last 40 hex digits of its word."""
    return F.concat(F.lit("0x"), F.substring(w, 25, 40))


def topic_hash(topics: Column, i: int) -> Column:
    return as_hash(topic_word(topics, i))


def topic_address(topics: Column, i: int) -> Column:
    return as_address(topic_word(topics, i))


def uint_long(w: Column) -> Column:
    """Unsigned word as bigint; null when it does not fit in 63 bits.

    The word is referenced once, so nesting this helper keeps expressions small.
    """
    digits = F.regexp_extract(w, r"^0{48}([0-7][0-9a-f]{15})$", 1)
    return F.conv(digits, 16, 10).cast("bigint")


def uint_decimal(w: Column) -> Column:
    """Unsigned word as decimal(38,0); null when it has more than 38 digits."""
    fits = (F.substring(w, 1, 32) == "0" * 32) & (F.substring(w, 33, 32) < _DECIMAL38_LIMIT_HEX)
    hi = F.conv(F.substring(w, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(w, 49, 16), 16, 10).cast("decimal(20,0)")
    return F.when(fits, (hi * F.lit(str(TWO_POW_64)).cast("decimal(20,0)") + lo).cast("decimal(38,0)"))


def wei_to_eth(w: Column) -> Column:
    """A wei amount word as ETH in double precision; null beyond 38 digits."""
    return uint_decimal(w).cast("double") / F.lit(1e18)


def uint_text(w: Column) -> Column:
    """Unsigned 256-bit word as exact decimal digits; null unless 64 hex digits.

    Values that fit 63 bits use the native conversion; wider ones are parsed
    by the JVM's arbitrary-precision integer through the ``reflect`` SQL
    function.
    """
    parsed = F.reflect(F.lit("scala.math.BigInt"), F.lit("apply"), w, F.lit(16))
    return F.coalesce(uint_long(w).cast("string"), F.when(w.rlike("^[0-9a-f]{64}$"), parsed))


def with_dynamic(df: DataFrame, slot: int, prefix: str, data_col: str = "data") -> DataFrame:
    """Locate the dynamic value whose offset is in word ``slot`` of data.

    Adds ``{prefix}_pos`` (1-based position of its first content digit in
    data) and ``{prefix}_len`` (its length word: bytes for ``bytes`` and
    ``string``, elements for arrays), both null when the offset or the
    length word lies outside the data.  Every intermediate value is its own
    column, so each is computed once and the generated code stays small.
    """
    data = F.col(data_col)
    n = F.length(data)
    off, lp, lw, ln = (f"{prefix}_{s}" for s in ("off", "lp", "lw", "ln"))
    return (
        df.withColumn(off, word(data, slot))
        .withColumn(off, uint_long(F.col(off)))
        .withColumn(lp, F.when(F.col(off) <= n, (F.col(off) * 2 + 3).cast("int")))
        .withColumn(lw, F.when(F.col(lp) + (WORD - 1) <= n, data.substr(F.col(lp), F.lit(WORD))))
        .withColumn(ln, uint_long(F.col(lw)))
        .withColumn(f"{prefix}_len", F.when(F.col(ln) <= n, F.col(ln).cast("int")))
        .withColumn(f"{prefix}_pos", F.when(F.col(f"{prefix}_len").isNotNull(), F.col(lp) + WORD))
        .drop(off, lp, lw, ln)
    )


def dynamic_hex(prefix: str, data_col: str = "data") -> Column:
    """Hex digits (no 0x) of a located dynamic ``bytes``/``string`` value."""
    data = F.col(data_col)
    pos, length = F.col(f"{prefix}_pos"), F.col(f"{prefix}_len")
    return F.when(pos - 1 + length * 2 <= F.length(data), data.substr(pos, length * 2))


def dynamic_words(prefix: str, data_col: str = "data") -> Column:
    """A located dynamic array of 32-byte words, as 64-digit strings.

    A zero length gives an empty array; an array running past the data is null.
    """
    data = F.col(data_col)
    pos, count = F.col(f"{prefix}_pos"), F.col(f"{prefix}_len")
    fits = pos - 1 + count * WORD <= F.length(data)
    return F.when(fits & (count == 0), F.array().cast("array<string>")).when(
        fits,
        F.transform(F.sequence(F.lit(0), count - 1), lambda k: data.substr(pos + k * WORD, F.lit(WORD))),
    )


def utf8_text(hex_digits: Column) -> Column:
    """Bytes given as hex decoded as UTF-8: bad sequences become U+FFFD, NULs go."""
    text = F.make_valid_utf8(F.unhex(hex_digits).cast("string"))
    return F.regexp_replace(text, "\u0000", "")


def last_byte_is_one(data: Column) -> Column:
    """Boolean word read by its last byte; null when data is under one word."""
    return F.when(
        data_ok(data) & (F.length(data) >= 2 + WORD), F.substring(data, -2, 2) == "01"
    )


def word_equals_one(w: Column) -> Column:
    return F.when(w.isNotNull(), w == "0" * 63 + "1")
