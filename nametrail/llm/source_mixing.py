"""Interleaves sources so that every stretch of the mixture holds the target weights.

Each source is cut into blocks.  Sources are joined in pairs, the two lightest
first, until one group holds all.  In a group of two with shares ``p`` and
``1 - p`` the n-th block (from 0) of the lighter one stands where ``p`` times the
length reaches ``n + 1/2``, and the other fills the gaps.  So a block finds its
slot from its number alone, step by step through the groups around its source.

A group of two is never more than half a block off, and of what a group is off
a source takes its share only.  After any number of slots each source has had
its fair share to within 1.7 blocks, and mostly within one; this does not grow
with the table.  Shares are kept to one part in ``UNIT``.

Rows are numbered without gathering a source in one task: they are dealt into
buckets, numbered inside each, and shifted by the sizes of the buckets before.

A source that runs out leaves its slots empty and the others keep their
order; no row is dropped or repeated.  A null source counts as a source of its
own.  A source without a weight, or with one that is null or not positive, gets
the smallest weight of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 1024
#: Parts that the length of a group is divided into.
UNIT = 1 << 30


def group_steps(weights: DataFrame) -> DataFrame:
    """The way from each source to the mixture, from ``(source, weight)`` rows.

    Returns ``source`` and ``steps``, one number for each group around it from the
    inside out: twice its share in units, negative where it is the heavier half.
    """
    weight = F.when((F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight").cast("double"))
    least = F.greatest(F.coalesce("least", F.lit(1.0)), F.col("total") / UNIT)
    leaf = lambda lane: F.struct(lane["source"].alias("source"), F.array().cast("array<bigint>").alias("steps"))
    groups = weights.agg(
        F.collect_list(F.struct(weight.alias("weight"), "source")).alias("lanes"),
        F.min(weight).alias("least"),
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("total"),
    ).select(
        F.transform(
            "lanes",
            lambda lane: F.struct(
                F.greatest(F.coalesce(lane["weight"], least), F.col("total") / UNIT).alias("weight"), F.array(leaf(lane)).alias("leaves")
            ),
        ).alias("groups")
    )

    def joined(ordered):
        """The groups with the two lightest made one."""
        light, heavy = ordered[0], ordered[1]
        total = light["weight"] + heavy["weight"]
        part = F.greatest(F.lit(1), F.round(UNIT * light["weight"] / total).cast("bigint"))
        grown = lambda group, step: F.transform(
            group["leaves"], lambda x: F.struct(x["source"].alias("source"), F.concat(x["steps"], F.array(step)).alias("steps"))
        )
        both = F.concat(grown(light, 2 * part), grown(heavy, 2 * (part - UNIT)))
        return F.concat(F.slice(ordered, 3, F.size(ordered)), F.array(F.struct(total.alias("weight"), both.alias("leaves"))))

    rounds = F.slice(F.sequence(F.lit(0), F.size("groups")), 3, F.size("groups"))
    whole = F.aggregate(rounds, F.col("groups"), lambda state, _: F.transform(F.array(F.sort_array(state)), joined)[0])
    return groups.where(F.size("groups") > 0).select(F.explode(whole[0]["leaves"]).alias("leaf")).select("leaf.source", "leaf.steps")


def slot_of(block: Column, steps: Column) -> Column:
    """The slot in the mixture of a source's block with this number."""

    def outward(number, step):
        odd, share = 2 * number + 1, F.abs(step)
        rest = UNIT * (odd % share) - (step > 0).cast("bigint")
        return UNIT * F.call_function("div", odd, share) + F.call_function("div", rest, share)

    return F.aggregate(steps, block.cast("bigint"), outward)


def mixed(rows: DataFrame, weights: DataFrame, source: str, key: str, block_rows: int = 64) -> DataFrame:
    """Place every row of ``rows`` in the mixture.

    Returns ``row`` (a struct of all input columns), ``slot`` (the place of the
    row's block in the mixture) and ``place`` (its place in the block).  Sorting
    by both gives the mixture.  Rows of a source follow in an order drawn from
    ``key``.
    """
    drawn = F.xxhash64(F.col(key), F.lit("mixture"))
    dealt = rows.select(
        F.struct("*").alias("row"),
        F.col(source).alias("lane"),
        drawn.alias("drawn"),
        F.pmod(drawn, F.lit(BUCKETS)).alias("bucket"),
    )
    within = Window.partitionBy("lane", "bucket").orderBy("drawn")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per source and bucket: the size of this table does not follow the rows.
    sizes = (
        dealt.groupBy(F.col("lane").alias("source"), F.col("bucket").alias("part"))
        .agg(F.count("*").alias("n"))
        .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    )
    wanted = weights.select(F.col("source").alias("name"), "weight")
    lanes = sizes.select("source").distinct().join(wanted, F.col("source").eqNullSafe(F.col("name")), "left")
    ways = group_steps(lanes.select("source", "weight")).withColumnRenamed("source", "name")
    plan = sizes.join(ways, F.col("source").eqNullSafe(F.col("name")))
    return (
        dealt.withColumn("nth", F.row_number().over(within))
        .join(plan, F.col("lane").eqNullSafe(F.col("source")) & (F.col("bucket") == F.col("part")))
        .withColumn("number", F.col("offset") + F.col("nth") - 1)
        .withColumn("block", F.floor(F.col("number") / block_rows))
        .select(
            "row",
            slot_of(F.col("block"), F.col("steps")).alias("slot"),
            (F.col("number") % block_rows).alias("place"),
        )
    )


def smoothed_weights(rows: DataFrame, source: str, exponent: float = 0.7) -> DataFrame:
    """Target weights in proportion to a power of each source's row count.

    An exponent below 1 gives small sources more than their share of the rows.
    """
    return rows.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    placed = mixed(documents, smoothed_weights(documents, "source"), "source", "doc_id")
    return placed.select("row.doc_id", "row.source", "slot", "place")
