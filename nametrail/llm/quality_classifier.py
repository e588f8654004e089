"""Text quality classifier: logistic regression over hashed word n-grams.

Words enter by their hash and by their shape: the kinds of characters they
hold and whether they repeat the word before.  The features of a text are its
single words, pairs and triples of words, and the same of shapes, hashed into a
fixed number of cells; each cell's value is its share of the text's n-grams.

Training follows the regularised leader (per-coordinate steps, with L1 and L2
terms).  Several shards of a bounded sample are trained side by side and their
weights averaged, so no task sees more than its shard.  Rows are learned from in
an order drawn from their content, so equal tables give equal scores.  A score is a sparse
dot product with the weights, which have a fixed size and go to every task.

A null or empty text has no features and gets the score of the bias alone.
Labels other than 0 and 1, and null ones, are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.llm.textbuffers import byte_codes, mix, slabs, span_hashes, utf8, word_spans

CELLS = 1 << 18
#: At most about this many labelled rows are learned from.
SAMPLE_ROWS = 20_000
#: Rows that one shard learns from.
SHARD_ROWS = 5_000
#: Texts from this score on count as good.
GOOD_SCORE = 0.3
EPOCHS = 12
_CODES = byte_codes(True)


def _kinds() -> np.ndarray:
    """One bit per kind of character: lower, upper, digit, each group of symbols, other bytes."""
    kinds = np.full(256, 64, np.uint8)
    kinds[33:128] = 32
    kinds[48:58] = 4
    kinds[65:91] = 2
    kinds[97:123] = 1
    kinds[[ord(c) for c in ".,;:'\"-()?"]] = 8
    kinds[ord("!")] = 16
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    return kinds


_KINDS = _kinds()


def ngram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash cell of every n-gram of every text, and the number of the text it is in."""
    data, offsets = utf8(texts)
    starts, ends, owner = word_spans(data, offsets) if data.size else (np.empty(0, np.int64),) * 3
    if not starts.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = span_hashes(_CODES[data], starts, ends)
    shapes = np.bitwise_or.reduceat(_KINDS[data], starts).astype(np.uint64)
    shapes[1:] |= ((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])).astype(np.uint64) << np.uint64(7)
    pairs = shapes[1:] << np.uint64(8) | shapes[:-1] | np.uint64(1 << 30)
    triples = pairs[1:] << np.uint64(8) | shapes[:-2] | np.uint64(1 << 40)
    two_words = mix(words[:-1] + np.uint64(1)) + words[1:]
    three_words = mix(two_words[:-1] + np.uint64(2)) + words[2:]
    pair_in, triple_in = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    hashes = [words, mix(shapes + np.uint64(1 << 20))]
    hashes += [mix(found[pair_in]) for found in (two_words, pairs)] + [mix(found[triple_in]) for found in (three_words, triples)]
    owners = [owner, owner, *[owner[1:][pair_in]] * 2, *[owner[2:][triple_in]] * 2]
    return (np.concatenate(hashes) % np.uint64(CELLS)).astype(np.int64), np.concatenate(owners)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slab in slabs(batches):
        cells, owner = ngram_cells(slab.column("text"))
        found, counts = np.unique(owner * CELLS + cells, return_counts=True)
        ends = np.searchsorted(found, np.arange(slab.num_rows + 1) * CELLS).astype(np.int32)
        totals = np.maximum(np.bincount(owner, minlength=slab.num_rows), 1)
        values = counts / totals[found // CELLS]
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (found % CELLS, values)]
        yield pa.record_batch([*map(slab.column, ("label", "shard", "place")), *lists], ["label", "shard", "place", "cells", "shares"])


def follow_regularised_leader(cells, shares, labels, alpha=2.0, beta=1.0, l1=1e-4, l2=1e-5) -> np.ndarray:
    """Weights (the last one is the bias) after ``EPOCHS`` passes over sparse examples."""
    slope, squares = np.zeros(CELLS + 1), np.zeros(CELLS + 1)

    def weights(at):
        z = slope[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    examples = [(np.append(c, CELLS), np.append(x, 1.0), y) for c, x, y in zip(cells, shares, labels, strict=True)]
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for n in order.permutation(len(examples)):
            at, x, y = examples[n]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            sigma = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / alpha
            slope[at] += gradient - sigma * w
            squares[at] += gradient**2
    return weights(np.arange(CELLS + 1))


def train(texts: DataFrame, labels: DataFrame, key: str, label: str) -> np.ndarray:
    """Learn from a sample of ``labels`` joined with ``texts`` (which has a ``text`` column) by ``key``.

    The sample takes every labelled row while there are at most ``SAMPLE_ROWS``,
    and about as many, drawn by the hash of the key, beyond that.
    """
    usable = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).where("_label IN (0, 1)")
    rows = usable.count()
    share = SAMPLE_ROWS / max(rows, SAMPLE_ROWS)
    shards = -(-min(max(rows, 1), SAMPLE_ROWS) // SHARD_ROWS)
    drawn = F.xxhash64("_key", F.lit("sample"))
    sample = usable.where(F.pmod(drawn, F.lit(1 << 30)) < int(share * (1 << 30))).withColumn(
        "_shard", F.pmod(F.xxhash64("_key", F.lit("shard")), F.lit(shards)).cast("int")
    )
    examples = (
        texts.select(F.col(key).alias("_id"), "text")
        .join(F.broadcast(sample), F.col("_id") == F.col("_key"))
        .select("text", F.col("_label").cast("int").alias("label"), F.col("_shard").alias("shard"), F.xxhash64("_key", "text", "_label").alias("place"))
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        model = follow_regularised_leader(rows["cells"], rows["shares"], rows["label"])
        used = np.union1d(np.flatnonzero(model), [CELLS])
        return pd.DataFrame({"shard": rows["shard"].iloc[0], "cell": used, "weight": model[used]})

    trained = (
        examples.mapInArrow(_features, "label int, shard int, place long, cells array<long>, shares array<double>")
        .groupBy("shard")
        .applyInPandas(fit, "shard int, cell long, weight double")
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "weight"))).alias("found"))
        # Each cell has a weight per shard at most; they are added up in a fixed order.
        .select("cell", F.aggregate("found", F.lit(0.0), lambda total, one: total + one["weight"]).alias("weight"), F.size("found").alias("shards"))
        .toPandas()
    )
    model = np.zeros(CELLS + 1)
    # Every shard reports its bias, so the bias tells how many shards had rows.
    model[trained["cell"].to_numpy(np.int64)] = trained["weight"] / max(trained["shards"].max(), 1) if len(trained) else 0
    return model


def score(texts: DataFrame, key: str, model: np.ndarray) -> DataFrame:
    """``key`` and ``score``, the probability of label 1, for every row of ``texts``."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            yield pa.record_batch([slab.column(0), pa.array(_scores(slab.column(1), model))], [key, "score"])

    chosen = texts.select(key, "text")
    return chosen.mapInArrow(scored, f"`{key}` {chosen.schema[key].dataType.simpleString()}, score double")


def accepted(texts: DataFrame, model: np.ndarray, threshold: float) -> DataFrame:
    """The rows of ``texts`` whose column ``text`` scores at least ``threshold``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            yield slab.filter(pa.array(_scores(slab.column("text"), model) >= threshold))

    return texts.mapInArrow(keep, texts.schema)


def _scores(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    cells, owner = ngram_cells(texts)
    totals = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return 1 / (1 + np.exp(-(np.bincount(owner, model[cells], minlength=len(texts)) / totals + model[-1])))


def held_out(key: str):
    """True for the fifth of the rows that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> np.ndarray:
    """Weights learned from the labels in ``folder`` that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    return train(documents, labels, "doc_id", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled rows that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score(documents, "doc_id", quality_model(spark, documents, folder))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", good.alias("predicted"))
