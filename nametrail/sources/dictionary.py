"""The label dictionary: label hash (32 bytes) to plaintext label.

Loaded from hash preimages.  Hashes arrive as 64 hex digits with or without
a ``0x`` prefix and in either case; several rows may carry the same hash.
The dictionary keeps one row per hash, so joining it never multiplies rows.
At full scale it holds well over a hundred million rows, so it is always
joined by its key and never broadcast whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nametrail.functions import keccak


def load_label_dictionary(preimages: DataFrame) -> DataFrame:
    """One row per 32-byte label hash; of several texts the smallest wins.

    Rows with a null or malformed hash, or a null or empty text, are
    dropped.  Whether the text really hashes to the key is not checked.
    """
    key = keccak.hex32_bytes(F.col("hashed"))
    return (
        preimages.where(F.col("text").isNotNull() & (F.col("text") != ""))
        .select(key.alias("label_hash"), F.col("text").alias("label"))
        .where(F.col("label_hash").isNotNull())
        .groupBy("label_hash")
        .agg(F.min("label").alias("label"))
    )


def hash_labels(preimages: DataFrame) -> DataFrame:
    """Dictionary rows computed from plaintext: Keccak-256 of each distinct text."""
    labels = preimages.where(F.col("text").isNotNull()).select(F.col("text").alias("label")).distinct()
    return labels.select("label", keccak.label_hash(F.col("label")).alias("label_hash"))


def recovered_labels(hashes: DataFrame, known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Labels of ``hashes`` that ``known`` lacks, found by hashing ``candidates`` (label, source).

    Each distinct text is hashed once; only its own hash counts as proof.
    Returns ``label_hash``, ``label`` and the sorted ``sources`` it was seen in.
    """
    unknown = (
        hashes.where(F.col("label_hash").isNotNull()).distinct().join(known.select("label_hash"), "label_hash", "left_anti")
    )
    texts = (
        candidates.where(F.col("label") != "")
        .groupBy("label")
        .agg(F.sort_array(F.collect_set("source")).alias("sources"))
        .withColumn("label_hash", keccak.keccak_binary(F.encode("label", "UTF-8")))
    )
    return texts.join(unknown, "label_hash", "left_semi").select("label_hash", "label", "sources")
