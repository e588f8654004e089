"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed.  In each window of ``WINDOW`` such
hashes the smallest one is chosen, the rightmost among equals, and kept with
its position.  Texts that share ``WINDOW + GRAM - 1`` words in a row therefore
share a fingerprint hash, and the positions tell where.

A text with fewer than ``GRAM`` words has the hash of all its words as its
fingerprint; null and empty texts, and white space alone, count as one empty
word.  Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
RANGES = 256


def fingerprint(text: Column) -> Column:
    """The chosen hashes of ``text``, each as ``hash * 2**31 + (2**31 - 1 - position)``.

    Packing the position below the hash makes the smallest value the rightmost
    of equal hashes, and keeps both in one number.
    """
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")
    last = F.lit((1 << 31) - 1)

    def packed(words: Column) -> Column:
        grams = F.sequence(F.lit(1), F.greatest(F.size(words) - (GRAM - 1), F.lit(1)))
        return F.transform(
            grams,
            lambda n: F.shiftrightunsigned(F.xxhash64(*(F.get(words, n - 1 + k) for k in range(GRAM))), 33) * (1 << 31)
            + (last - n),
        )

    def chosen(hashes: Column) -> Column:
        windows = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1)))
        return F.array_distinct(F.transform(windows, lambda n: F.array_min(F.slice(hashes, n, WINDOW))))

    return _with(_with(words, packed), chosen)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def hashes(chosen: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(chosen, lambda x: F.shiftright(x, 31).cast("int")))


def positions(chosen: Column) -> Column:
    """The number of the first word (from 0) of each chosen hash."""
    return F.transform(chosen, lambda x: (F.lit((1 << 31) - 2) - x.bitwiseAND(F.lit((1 << 31) - 1))).cast("int"))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def printable(chosen: Column) -> Column:
    """A fingerprint as text: hash and position of each choice, in hexadecimal."""
    return F.array_join(F.transform(chosen, F.hex), " ")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row's ``columns`` beside those of the row with the next smaller ``key`` (``next_*``).

    After the smallest key comes the largest.  The keys are cut into ranges at
    quantiles, and the largest row below a cut is also sent to the range above
    it, so every range finds its neighbours on its own.
    """
    shares = [n / RANGES for n in range(1, RANGES)]
    edges = rows.agg(
        F.min(key).alias("low"), F.max(key).alias("high"), F.percentile_approx(key, shares, 10_000).alias("cuts")
    ).first()
    if edges.high is None:
        edges = {"low": 0, "high": 0, "cuts": []}
    cuts = sorted({*edges["cuts"]} - {edges["high"]})
    # Range n holds the keys above cut n - 1 up to cut n; its last row is also the guest of range n + 1.
    edge = F.array(*map(F.lit, cuts)).cast("array<long>") if cuts else F.array().cast("array<long>")
    home = F.size(F.filter(edge, lambda cut: cut < F.col(key)))
    guest = F.when(F.array_contains(edge, F.col(key)), home + 1)
    wrap = F.when(F.col(key) == edges["high"], F.lit(0))
    seats = F.array(
        F.struct(home.alias("part"), F.lit(0).alias("guest")),
        F.struct(guest.alias("part"), F.lit(1).alias("guest")),
        F.struct(wrap.alias("part"), F.lit(2).alias("guest")),
    )
    order = Window.partitionBy("seat.part").orderBy("seat.guest", F.desc(key))
    return (
        rows.select(key, *columns, F.explode(F.filter(seats, lambda s: s["part"].isNotNull())).alias("seat"))
        .select("*", *(F.lead(name).over(order).alias(f"next_{name}") for name in columns))
        .where("seat.guest = 0")
        .drop("seat")
    )


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How a fingerprint holds up when the last third of a text is replaced.

    Each document's last third gives way to the start of the next document (in
    descending order of id).  Returns the fingerprints before and after, and
    how alike the first is to the second and to the next document's.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = documents.withColumn("print", fingerprint(F.col("text")))
    size = F.char_length("text")
    replaced = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
    return (
        with_next(printed, "doc_id", ["text", "print"])
        .select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            printable(F.col("print")).alias("fingerprint"),
            printable(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(hashes(F.col("print")), hashes(F.col("edited_print"))).alias("near_edited"),
            likeness(hashes(F.col("print")), hashes(F.col("next_print"))).alias("near_next"),
        )
    )
