"""Names one typing slip away from each other.

A slip is one character inserted, left out or replaced, or two different
neighbours swapped.  Two names one slip apart become equal when at most one
character is taken out of each, so names meet by what is left of them and the
places taken out tell the slip.  No name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainders(label: Column) -> Column:
    """(hash, place, taken) for the whole label (place 0) and for the label without each character."""
    places = F.sequence(F.lit(0), F.char_length(label))

    def without(place: Column) -> Column:
        left = F.when(place == 0, label).otherwise(
            F.concat(F.substring(label, F.lit(1), place - 1), F.substring(label, place + 1, F.char_length(label)))
        )
        taken = F.when(place > 0, F.substring(label, place, F.lit(1)))
        # Two hashes: what is left of long labels is not stored once per character.
        return F.struct(F.xxhash64(left).alias("one"), F.xxhash64(F.lit("second"), left).alias("two"), place.alias("place"), taken.alias("taken"))

    return F.transform(places, without)


def one_slip_apart(wanted: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (``label``, ``similar``) of a label in ``wanted`` and one in ``others`` exactly one slip apart."""

    def rests(rows: DataFrame, name: str, side: str) -> DataFrame:
        labels = rows.select(F.col("label").alias(name)).distinct()
        return labels.select(name, F.explode(remainders(F.col(name))).alias("rest")).select(
            name, F.col("rest.one").alias("one"), F.col("rest.two").alias("two"), F.col("rest.place").alias(f"place_{side}"), F.col("rest.taken").alias(f"taken_{side}")
        )

    a, b = F.col("place_a"), F.col("place_b")
    one_longer = (a == 0) != (b == 0)
    replaced = (a > 0) & (a == b)
    swapped = (a > 0) & (b > 0) & (F.abs(a - b) == 1) & (F.col("taken_a") == F.col("taken_b"))
    met = rests(wanted, "label", "a").join(rests(others, "similar", "b"), ["one", "two"])
    return met.where((F.col("label") != F.col("similar")) & (one_longer | replaced | swapped)).select("label", "similar").distinct()


def _with_label(rows: DataFrame, name: str) -> DataFrame:
    """Rows whose ``name`` is one label below ``.eth``, with that ``label``."""
    label = F.regexp_extract(name, r"(?s)^([^.]+)\.eth\z", 1)
    return rows.withColumn("label", label).where("label <> ''")


def lookalike_names(in_use: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Names that pay somebody else and are one slip away from a name an account goes by.

    ``in_use`` holds (address, name) and ``resolutions`` (node, name, addr), both with normalized names.
    """
    used = _with_label(in_use.select("address", "name").distinct(), "name")
    targets = _with_label(resolutions.select("node", "name", "addr"), "name").select(
        F.col("label").alias("similar"), F.col("name").alias("lookalike"), F.col("node").alias("lookalike_node"), F.col("addr").alias("lookalike_addr")
    )
    pairs = one_slip_apart(used, targets.select(F.col("similar").alias("label")))
    found = used.join(pairs, "label").join(targets, "similar").where("lookalike_addr <> address")
    return found.select("address", "name", "lookalike", "lookalike_node", "lookalike_addr")
