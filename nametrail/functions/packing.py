"""Hex text as bytes, to move and sort large tables at half their size.

Hashes, addresses and event data are ``0x``-prefixed lower-case hex, two
characters per byte, and fast compression cannot undo that.  Packing is exact
for any text: what is not such hex is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nametrail.functions.keccak import bytes_to_hex

# first byte of a packed value: how the rest is to be read
HEX, TEXT = bytes([1]), bytes([0])


def packed(text: Column) -> Column:
    """``text`` as bytes; equal texts give equal bytes, null stays null."""
    digits = F.unhex(F.substr(text, F.lit(3)))
    is_hex = text.startswith("0x") & (F.octet_length(text) % 2 == 0) & (F.lower(text) == text) & digits.isNotNull()
    return F.when(is_hex, F.concat(F.lit(HEX), digits)).otherwise(F.concat(F.lit(TEXT), text.cast("binary")))


def unpacked(data: Column) -> Column:
    """The text that :func:`packed` was given."""
    rest = F.substr(data, F.lit(2))
    return F.when(F.substring(data, 1, 1) == F.lit(HEX), bytes_to_hex(rest)).otherwise(rest.cast("string"))


def packed_words(words: Column) -> Column:
    """A list of one to four 32-byte hex words as one run of bytes; null for any other list."""
    joined = F.array_join(words, ",")
    are_words = joined.rlike(r"^0x[0-9a-f]{64}(,0x[0-9a-f]{64}){0,3}\z") & (F.octet_length(joined) == 67 * F.size(words) - 1)
    return F.when(are_words, F.unhex(F.replace(F.substr(joined, F.lit(3)), F.lit(",0x"), F.lit(""))))


def unpacked_words(data: Column) -> Column:
    """The list that :func:`packed_words` was given, null where it gave null."""
    word = [bytes_to_hex(F.substring(data, 32 * i + 1, 32)) for i in range(4)]
    words = F.when(F.octet_length(data) == 32, F.array(word[0]))
    for count in range(2, 5):
        words = words.when(F.octet_length(data) == 32 * count, F.array(*word[:count]))
    return words
