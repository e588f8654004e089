"""Joins texts whose sets of word shingles are alike, by parity sketches.

A text's shingles are thrown into the words of a sketch: each shingle's hash
is XORed into the word its hash names.  A shingle held by only one of two
texts changes one word, so the number of differing words is at most the size
of the symmetric difference.  For texts with a Jaccard similarity of at least
``percent`` that size is bounded, and by the pigeonhole principle some of the
words that are not empty must be equal.  Those words are the join keys.

Sketches have as many words as suit the size of the set, by bands of sizes; a
text near the end of its band also enters the next one.  Large sets use a
fixed number of their words, and the bound on differing words then holds but
for a chance of less than one in a million for the least similar pairs.

Of the at least ``m`` equal words of a pair, the ``m - 1`` most frequent ones can
be spared in every text.  That keeps common passages from bringing together
texts that share little else.

Copies with equal sets are taken as one text first.  Candidates that share a
key are checked against one of them, then against another.  Only those still in
different components are checked against each other, where they share one of
their rarer shingles, so neither a group of near copies nor a common passage
costs all its pairs.  Every candidate is verified on the sets (of 32 bits per
shingle).

A null or blank text has an empty set and is linked with nothing.  Repeated ids
are taken as texts of their own with the same id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nametrail.llm.components import connected_components
from nametrail.llm.storage import materialize
from nametrail.llm.textbuffers import mix, shingle_sets, slabs

SHINGLE_WORDS = 5
PERCENT = 75
#: Words of a sketch that serve as keys.
SKETCH_WORDS = 512
SETS = "doc long, n_shingles long, class_hi long, class_lo long, shingles binary"


def sketch_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of one set: its sketch words that are not empty, and how many frequent ones it can spare.

    Only the first ``SKETCH_WORDS`` words of a sketch serve as keys.
    """
    size = shingles.size
    if not size:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    own = int(size).bit_length()
    # A partner has at most 4/3 as many shingles.
    bands = [own] if (4 * size) // 3 < 1 << own else [own, own + 1]
    keys, spares = [], []
    for band in bands:
        words = 2 << band
        at = shingles % np.uint64(words)
        chosen = at < SKETCH_WORDS if words > SKETCH_WORDS else np.ones(size, bool)
        at, used = at[chosen].astype(np.int64), shingles[chosen]
        order = np.argsort(at, kind="stable")
        at, used = at[order], used[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        if not first.size:
            continue
        parity = np.bitwise_xor.reduceat(used, first)
        # Of a pair, at most a third of either set's size differs.
        differ = size / 3
        if words > SKETCH_WORDS:
            mean = differ * SKETCH_WORDS / words
            differ = mean + 6 * np.sqrt(mean)
        keys.append(mix(parity ^ np.uint64(band << 40) ^ at[first].astype(np.uint64)))
        spares.append(np.full(first.size, max(0, first.size - int(differ) - 1), np.int32))
    return np.concatenate([*keys, np.empty(0, np.uint64)]), np.concatenate([*spares, np.empty(0, np.int32)])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two checksums and the hashes (of 32 bits) of every text's set."""
    for slab in slabs(batches):
        hashes, ends = shingle_sets(slab.column("text"), SHINGLE_WORDS)
        sets = [hashes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        classes = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (np.sum, lambda s: np.sum(mix(s)))]
        shingles = pa.array([s.astype("<u4").tobytes() for s in sets], pa.binary())
        yield pa.record_batch(
            [slab.column("doc"), pa.array(np.diff(ends)), *map(pa.array, classes), shingles],
            ["doc", "n_shingles", "class_hi", "class_lo", "shingles"],
        )


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The join keys of every text, one row each."""
    for slab in slabs(batches):
        hashes, ends = shingle_sets(slab.column("text"), SHINGLE_WORDS)
        found = [sketch_keys(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        docs = slab.column("doc").take(pa.array(np.repeat(np.arange(slab.num_rows), [k.size for k, _ in found])))
        keys, spares = (np.concatenate(part) for part in zip(*found, strict=True))
        yield pa.record_batch([docs, pa.array(keys.view(np.int64)), pa.array(spares)], ["doc", "key", "spare"])


def _shingle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of every set, with the set's component and size."""
    for slab in slabs(batches, "shingles"):
        sets = [np.frombuffer(s.as_buffer(), "<u4") for s in slab.column("shingles")]
        sizes = np.array([s.size for s in sets], np.int64)
        rows = pa.array(np.repeat(np.arange(slab.num_rows), sizes))
        columns = [slab.column("doc").take(rows), slab.column("component").take(rows), pa.array(sizes).take(rows)]
        yield pa.record_batch([*columns, pa.array(np.concatenate(sets).astype(np.int64))], ["doc", "component", "size", "key"])


def _open_pairs(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components whose sets can be alike, among texts whose sketches still meet.

    Two alike sets share at least ``2 p / (1 + p)`` of the smaller and ``p`` of
    the larger one.  With the shingles of each set ranked from the most frequent
    one, the rarest shared shingle therefore ranks at least that far down in
    both.  Only those ranks are joined, and only where neither rank is below the
    number of shingles that two sets of these sizes must share.  A passage common
    to many texts thus brings together just those it makes alike.
    """
    left_open = sets.join(labelled.select("doc", "component").distinct(), "doc").select("doc", "component", "shingles")
    schema = "doc long not null, component long not null, size long not null, key long not null"
    keys = left_open.mapInArrow(_shingle_rows, schema).repartition("key")
    shared = keys.groupBy("key").agg(F.count("doc").alias("texts")).where("texts > 1")
    rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("texts"), "key"))
    ranked = keys.join(shared.hint("shuffle_hash"), "key").withColumn("rank", rank)
    ranked = materialize(ranked.where(100 * F.col("rank") >= PERCENT * F.col("size")).drop("texts"), "rare-shingles")
    small = ranked.where((100 + PERCENT) * F.col("rank") >= 2 * PERCENT * F.col("size"))
    small = small.select("key", F.col("doc").alias("a"), F.col("component").alias("of_a"), F.col("size").alias("size_a"), F.col("rank").alias("rank_a"))
    large = ranked.select("key", F.col("doc").alias("b"), F.col("component").alias("of_b"), F.col("size").alias("size_b"), F.col("rank").alias("rank_b"))
    fits = (
        (F.col("of_a") != F.col("of_b"))
        & (F.struct("size_a", "a") < F.struct("size_b", "b"))
        & ((100 + PERCENT) * F.least("rank_a", "rank_b") >= PERCENT * (F.col("size_a") + F.col("size_b")))
    )
    return small.join(large, (small["key"] == large["key"]) & fits).select("a", "b").distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are alike enough."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"set_{name}"))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), "<u4") for x in (left, right))
                shared = np.intersect1d(left, right).size
                keep.append(100 * shared >= PERCENT * (left.size + right.size - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(verify, "a long, b long")


def _spared(keys: DataFrame, *more: str) -> DataFrame:
    """``key`` and ``doc`` for keys of several texts, without the most frequent ones a text can spare."""
    shared = keys.groupBy("key").agg(F.count("doc").alias("texts")).where("texts > 1")
    rank = Window.partitionBy("doc", "spare").orderBy(F.desc("texts"), "key")
    ranked = keys.join(shared.hint("shuffle_hash"), "key").withColumn("rank", F.row_number().over(rank))
    return ranked.where(F.col("rank") > F.col("spare")).select("key", "doc", *more)


def similar_groups(texts: DataFrame, key: str) -> DataFrame:
    """Groups of texts linked by similar sets: ``doc``, ``n_shingles`` and ``component`` for every row.

    ``texts`` has a column ``text`` and an integer ``key``.  A component is
    named by its smallest key.
    """
    documents = texts.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("doc"), "text")
    sets = materialize(documents.mapInArrow(_sets, SETS), "shingle-sets")
    alike = ["n_shingles", "class_hi", "class_lo"]
    classes = sets.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc").alias("first"))
    classes = materialize(classes, "shingle-classes")
    # One exchange by key serves both the count of texts and the join with it.
    keys = documents.mapInArrow(_keys, "doc long not null, key long not null, spare int not null").repartition("key")
    firsts = classes.select(F.col("first").alias("doc"))
    members = materialize(_spared(keys).join(firsts, "doc", "left_semi"), "sketch-keys")
    labelled = _unsettled(members, None)
    found = labelled.select("doc").distinct()
    wanted = materialize(sets.join(found, "doc", "left_semi").select("doc", "shingles").dropDuplicates(["doc"]), "candidate-sets")

    links = None
    for pick in (F.min_by, F.max_by, None):
        pairs = _open_pairs(labelled, wanted) if pick is None else _one_partner(labelled, pick)
        more = _linked(pairs, wanted)
        links = materialize(more if links is None else links.union(more), "similar-pairs")
        groups = connected_components(links)
        if pick is not None:
            labelled = _unsettled(members, groups)
    of_class = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        *alike, F.coalesce("component", "first").alias("component")
    )
    return sets.select("doc", *alike).join(of_class, alike, "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("component")
    )


def _one_partner(labelled: DataFrame, pick) -> DataFrame:
    """For each text the partner it shares most keys with, among the first (or last) texts of its keys."""
    partner = labelled.groupBy("key").agg(pick("doc", F.struct("component", "doc")).alias("b"), pick("component", F.struct("component", "doc")).alias("of_b"))
    shared = labelled.join(partner, "key").where("component <> of_b").groupBy(F.col("doc").alias("a"), "b").count()
    return shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _unsettled(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` with their components, for keys whose texts are not all in one component."""
    labelled = members.withColumn("component", F.col("doc"))
    if groups is not None:
        known = groups.select(F.col("node").alias("doc"), F.col("component").alias("known"))
        labelled = members.join(known, "doc", "left").select("key", "doc", F.coalesce("known", "doc").alias("component"))
    open_keys = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(labelled.join(open_keys.where("low < high").select("key"), "key", "left_semi"), "open-keys")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_groups(documents, "doc_id").select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
