"""Fill-in-the-middle training texts, cut between tokens.

A text is cut twice and its pieces are put in an order in which the middle
comes last, each piece behind its mark.  A model trained on such texts learns
to fill a gap.  Cuts never fall inside a word: the tokens are runs of ASCII
letters and single other characters.

The ends of a text's tokens are kept as a compressed set of positions, in
containers of ``SPAN`` characters: a list where tokens are few, runs where
most characters are tokens of their own, a bitmap in between.  Counts up to
each container lead from the number of a token to its end, without a list of
all tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass
class Listed:
    """Positions one by one."""

    places: np.ndarray

    def select(self, n: int) -> int:
        return int(self.places[n])


@dataclass
class Runs:
    """Unbroken runs of positions: where each starts and how many positions come before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, side="right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


@dataclass
class Bitmap:
    """One bit for every character."""

    bits: np.ndarray

    def select(self, n: int) -> int:
        counts = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(counts, n, side="right"))
        left = n - (int(counts[byte - 1]) if byte else 0)
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[left])


def container(ends: np.ndarray) -> Listed | Runs | Bitmap:
    """The smallest form of a set of positions, given as one flag for every character."""
    places = np.flatnonzero(ends).astype(np.uint16)
    opens = np.flatnonzero(np.diff(places.astype(np.int32), prepend=-2) != 1)
    sizes = {Listed: 2 * places.size, Runs: 4 * opens.size, Bitmap: -(-ends.size // 8)}
    kind = min(sizes, key=sizes.get)
    if kind is Runs:
        return Runs(places[opens], opens.astype(np.uint16))
    return Listed(places) if kind is Listed else Bitmap(np.packbits(ends))


class Boundaries:
    """The ends of all tokens of a text."""

    def __init__(self, text: str):
        self.containers, counts = [], [0]
        for start in range(0, len(text), SPAN):
            codes = np.frombuffer(text[start : start + SPAN + 1].encode("utf-32-le", "surrogatepass"), "<u4")
            letters = (codes | 32) - np.uint32(97) < 26
            # A token goes on only between two letters; one more character was read to see that.
            ends = np.ones(min(SPAN, len(text) - start), bool)
            ends[: letters.size - 1] = ~(letters[:-1] & letters[1:])
            self.containers.append(container(ends))
            counts.append(counts[-1] + int(np.count_nonzero(ends)))
        self.counts = np.array(counts)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def after(self, tokens: int) -> int:
        """The number of characters that the first ``tokens`` tokens have."""
        if not tokens:
            return 0
        at = int(np.searchsorted(self.counts, tokens, side="left")) - 1
        return at * SPAN + self.containers[at].select(tokens - 1 - int(self.counts[at])) + 1


@arrow_udf(StructType([StructField("n", LongType()), StructField("first", IntegerType()), StructField("second", IntegerType())]))
def cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of tokens, and the characters before each of the two cuts that the draws choose."""
    found = []
    for text, *draws in zip(texts, one, other, strict=True):
        ends = Boundaries(text.as_py() or "")
        first, second = sorted(draw.as_py() % (len(ends) + 1) for draw in draws)
        found.append({"n": len(ends), "first": ends.after(first), "second": ends.after(second)})
    return pa.array(found, pa.struct({"n": pa.int64(), "first": pa.int32(), "second": pa.int32()}))


def middle_last(rows: DataFrame, key: str, text: str, seed: int = 1, share: int = 90, swapped: int = 20) -> DataFrame:
    """Rearrange ``share`` percent of the texts, ``swapped`` percent of them with the suffix first.

    Returns ``row`` (a struct of the input columns without ``text``), ``n``
    tokens, ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix,
    middle; ``plain``: the text as it was), ``prefix_chars``, ``middle_chars``
    and ``output``.  Draws depend on ``seed`` and ``key`` alone, so rows with
    one key are cut by the same draws; a null key draws as an empty one.  Null
    texts count as empty.  Empty texts, and texts that hold a mark, stay plain.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda n: F.conv(F.substring("digest", 8 * n - 7, 8), 16, 10).cast("long")
    rest = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != text))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | marked | (draw(3) % 100 >= share), "plain")
        .when(draw(4) % 100 < swapped, "spm")
        .otherwise("psm")
    )
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.char_length("text")))
    moved = F.col("form") != "plain"
    return (
        rows.select(rest.alias("row"), body.alias("text"), digest.alias("digest"))
        .withColumn("cut", cuts("text", draw(1), draw(2)))
        .withColumn("form", form)
        .select(
            "row",
            F.col("cut.n").alias("n"),
            "form",
            F.when(moved, first.cast("long")).alias("prefix_chars"),
            F.when(moved, (second - first).cast("long")).alias("middle_chars"),
            F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
            .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
            .otherwise(F.col("text"))
            .alias("output"),
        )
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``middle_last`` made ``output`` from."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
        .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
        .otherwise(output)
    )


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the rearranged and of the restored text of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return middle_last(documents, "doc_id", "text").select(
        "row.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
