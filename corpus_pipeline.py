"""Turns raw documents into an ordered, tokenized training corpus.

The stages run in order; each one works on the table the stage before it
wrote.  All but the last return the columns of ``documents``:

1. ``quality``: documents that the quality classifier rejects go.
2. ``near_duplicates``: of each group of similar documents the one with the
   smallest id stays.
3. ``repeated_passages``: passages of 50 bytes or more that an earlier document
   holds are cut from the text.
4. ``mixture``: the documents are written in the order of a mixture that gives
   small sources more than their share.
5. ``tokens``: texts become token ids; ``shard`` and ``row`` keep the order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.llm import bpe, near_duplicates, quality_classifier, repeated_passages, source_mixing
from nametrail.llm.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the classifier accepts; it learns from labelled rows of ``docs``."""
    model = quality_classifier.quality_model(spark, docs, sf_dir)
    return quality_classifier.accepted(docs, model, quality_classifier.GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without words all stay."""
    groups = near_duplicates.similar_groups(docs, "doc_id")
    copies = groups.where("component < doc").select(F.col("doc").alias("copy"))
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of earlier documents; characters cut in part go whole."""
    cut = repeated_passages.without_repeats(docs, "doc_id", as_text=True)
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(changed.get(name, F.col("rest")[name]).alias(name) for name in docs.columns))


def order_by_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents in the order of the mixture."""
    weights = source_mixing.smoothed_weights(docs, "source")
    placed = source_mixing.mixed(docs, weights, "source", "doc_id")
    return placed.orderBy("slot", "place").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its place in the files of the mixture."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = docs.select("doc_id", "lang", "source", "text", F.col("_metadata.file_name").alias("shard"), F.col("_metadata.row_index").alias("row"))
    return bpe.encoded(placed, definition).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", order_by_mixture),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
