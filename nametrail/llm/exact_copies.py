"""Groups of identical texts, found by progressive refinement.

Texts are told apart by what is cheap before what is dear: first by length,
then by a hash of their first ``HEAD`` characters, and only texts that still
look like another one are hashed in full.  What a step has found travels to
the next as a bitmap of fixed size with a bit for every length (or head) that
more than one row has.  Two lengths may share a bit; that costs a hash and
changes no result.  So texts are never shuffled, and no step sends more than
``BITS`` bits to a task.

Texts are equal when they are identical after each run of white space (blank,
tab, line feed, vertical tab, form feed, carriage return) became one blank.  A
null text counts as empty, and all empty texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.llm.storage import materialize

HEAD = 256
#: Size of each bitmap: 2**26 bits are 8 MB.
BITS = 1 << 26
#: A group of copies is spread over so many parts wherever its rows are joined.
PARTS = 1024


def one_spaced(text: Column) -> Column:
    """``text`` with each run of white space as one blank; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def repeated_keys(keys: DataFrame, bits: int = BITS) -> DataFrame:
    """A bitmap of the values of ``key`` that more than one row of ``keys`` has."""
    place = F.pmod("key", F.lit(bits))
    repeated = keys.groupBy("key").count().where("count > 1").select(place.alias("place"))
    return repeated.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")
    )


def with_repeated(rows: DataFrame, key: Column, bitmap: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows whose ``key`` has a bit in ``bitmap`` get ``repeated`` = true, the others false."""
    place = F.pmod(key, F.lit(bits))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    # A bitmap has at most BITS bits, however many rows there are.
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bucket"), "left")
    return found.withColumn("repeated", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bitmap")


def copies(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Every row of ``rows`` with the group of equal texts it belongs to.

    Returns ``row`` (a struct of the input columns without ``text``),
    ``first_key`` (the smallest key of the group), ``group_size`` and ``kept``.
    Exactly one row of a group is kept: one with the smallest key.  Null keys
    come after all others.  Repeated rows count as rows of their own.
    """
    rest = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != text))
    start = rows.select(rest.alias("row"), one_spaced(F.col(text)).alias("text"))
    length = F.octet_length("text").cast("long")
    head = F.xxhash64(length, F.substring("text", 1, HEAD))

    lengths = repeated_keys(start.select(length.alias("key")))
    same_length = with_repeated(start, length, lengths).where("repeated").drop("repeated")
    heads = repeated_keys(same_length.select(head.alias("key")))
    marked = materialize(
        with_repeated(start, head, heads).select(
            "row",
            F.monotonically_increasing_id().alias("mark"),
            F.when(F.col("repeated"), F.unhex(F.sha2("text", 256))).alias("digest"),
        ),
        "copies",
    )

    # A row that no other resembles has no digest and meets nothing; its part only spreads it.
    spread = F.xxhash64("mark")
    placed = marked.withColumn("part", F.when(F.col("digest").isNull(), spread).otherwise(F.pmod(spread, F.lit(PARTS))))
    own_key = F.col("row")[key]
    rank = F.struct(own_key.isNull().alias("none"), own_key.alias("key"), F.col("mark"))
    groups = (
        placed.where(F.col("digest").isNotNull())
        .groupBy("digest", "part")
        .agg(F.min(rank).alias("first"), F.count("*").alias("n"))
        .groupBy("digest")
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
        .where("n > 1")
        .select("digest", "first", "n", F.explode("parts").alias("part"))
    )
    return placed.join(groups, ["digest", "part"], "left").select(
        "row",
        F.when(F.col("n").isNull(), own_key).otherwise(F.col("first.key")).alias("first_key"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.mark") == F.col("mark"), F.lit(True)).alias("kept"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts, and the digest of its text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.sha2(one_spaced(F.col("text")), 256).alias("text_sha256")
    )
    return copies(documents, "doc_id", "text").select(
        "row.doc_id", F.col("first_key").alias("keep_id"), "group_size", "kept", "row.text_sha256"
    )
