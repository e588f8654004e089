"""Draws the texts that look most like a target corpus.

Every text is a bag of features: its runs of one to three words, hashed into
``BUCKETS`` buckets.  How much more common a bucket is in the target than in
the corpus is its gain, and the sum of a text's gains is its weight.  Random
noise on top of the weights turns "take the highest scores" into a draw without
replacement in proportion to the weights.

The draw never sorts the corpus.  Scores are written once; then the score of
the last drawn row is closed in by counting rows in ever smaller ranges, and
among rows with that score the id of the last drawn one in the same way.  Only
the drawn rows are sorted, in ranges, to number them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nametrail.llm.storage import materialize

BUCKETS = 10_000
#: Texts are split into words in pieces of so many bytes.
PIECE = 1 << 20
#: Ranges that one count tells apart.
RANGES = 64

#: Words are made of digits, ASCII letters and all bytes of other characters; the rest parts them.
_WORD_BYTES = bytes(
    b if chr(b).isdigit() or chr(b).islower() or b >= 0x80 else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-case words of a text, piece by piece."""
    start = 0
    while start < len(text):
        stop = start + PIECE
        piece = text[start:stop].translate(_WORD_BYTES)
        while stop < len(text) and not piece.endswith(b" "):
            # The piece ends inside a word: read on to its end.
            more = text[stop : stop + 4096].translate(_WORD_BYTES)
            end = more.find(b" ") + 1 or len(more)
            piece, stop = piece + more[:end], stop + end
        yield piece.split()
        start = stop


def features(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text its number of words and the buckets of its features.

    Runs of words across two pieces are counted with the second one.
    """
    last: list[bytes] = []
    for words in _words(text or b""):
        # A checksum can be carried on, so that of a run of words starts from that of the run before.
        tails = [b" " + word for word in last + words]
        one = list(map(crc32, last + words))
        two = list(map(crc32, tails[1:], one))
        three = list(map(crc32, tails[2:], two))
        found = one[len(last) :] + two[max(len(last) - 1, 0) :] + three
        yield len(words), np.array(found, np.int64) % BUCKETS
        last = (last + words)[-2:]


def bucket_counts(texts: DataFrame, text: str) -> DataFrame:
    """``bucket`` and ``n``, its number of features in all ``texts``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, buckets in features(value.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of every bucket, in thousandths, from the bucket counts of corpus and target."""
    counts = np.zeros((2, BUCKETS))
    for row, table in enumerate((corpus, target)):
        # BUCKETS rows at most, whatever the size of the corpus.
        for found in table.collect():
            counts[row, found["bucket"]] = found["n"]
    s, t = counts
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: Column, gain: np.ndarray) -> Column:
    """Words, features and weight of a text: a struct of ``words``, ``features`` and ``weight``."""

    @arrow_udf("struct<words: bigint, features: bigint, weight: bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for n, value in enumerate(texts):
            for words, buckets in features(value.as_py()):
                out[:, n] += words, buckets.size, gain[buckets].sum()
        return pa.StructArray.from_arrays([*map(pa.array, out)], ["words", "features", "weight"])

    return weigh(text.cast("binary"))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(part)))


def nth_smallest(rows: DataFrame, value: str, n: int) -> int:
    """The ``n``-th smallest (from 1) whole number in a column, found by counting alone."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        # Python's numbers: the width of a range of 64-bit values can take 65 bits.
        step = -(-(high - low + 1) // RANGES)
        ends = [min(low + step * (k + 1) - 1, high) for k in range(RANGES)]
        counts = rows.agg(*(F.count_if(F.col(value) <= end) for end in ends)).first()
        k = next(k for k in range(RANGES) if counts[k] >= n)
        low, high = low + step * k, ends[k]
    return low


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their place (from 1) in ``order``, numbered range by range."""
    ranges = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("within", within).join(starts, "range").withColumn("rank", F.col("start") + F.col("within")).drop("range", "start", "within")


def resampled(rows: DataFrame, key: str, text: str, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` percent of the texts with at least ``least_words`` words.

    ``target`` holds the texts to resemble in its first column, ``key`` a whole
    number.  Returns ``row`` (a struct of the input columns without ``text``),
    ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, the highest score
    first and the smaller key among equals; null if not drawn).  Null texts have
    no words and a weight of 0.  Rows with a null key are scored but never drawn.
    Repeated rows are drawn one by one.
    """
    gain = gains(bucket_counts(rows, text), bucket_counts(target, target.columns[0]))
    rest = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != text))
    scored = materialize(
        rows.select(rest.alias("row"), F.col(key).cast("long").alias("key"), weighed(F.col(text), gain).alias("found")).select(
            "row",
            "key",
            F.col("found.features").alias("n_features"),
            F.col("found.weight").alias("weight"),
            (F.col("found.weight") + noise(F.col("key"), seed)).alias("score"),
            ((F.col("found.words") >= least_words) & F.col("key").isNotNull()).alias("eligible"),
        ),
        "scores",
    )
    eligible = scored.where("eligible").select("key", (-F.col("score")).alias("behind"))
    wanted = eligible.count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        last = nth_smallest(eligible, "behind", wanted)
        better = eligible.where(F.col("behind") < last).count()
        last_key = nth_smallest(eligible.where(F.col("behind") == last), "key", wanted - better)
        drawn = F.col("eligible") & ((F.col("score") > -last) | ((F.col("score") == -last) & (F.col("key") <= last_key)))
    # Repeated rows can tie even on the key; those beyond the wanted number stay without a rank.
    places = ranked(scored.where(drawn), [F.desc("score"), F.asc("key")])
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    columns = ["row", "n_features", "weight", "score"]
    return places.select(*columns, rank.alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long"))
    )


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select("text")
    return resampled(documents, "doc_id", "text", benchmark).select("row.doc_id", "n_features", "weight", "score", "rank")
