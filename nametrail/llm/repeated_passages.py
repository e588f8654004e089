"""Removes passages that an earlier text already holds, byte for byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
text with a smaller id.  Strings are compared by hashes built through prefix
doubling: two hashes of strings of length n side by side name a string of
length 2n, until the threshold is reached.

Ranking every position of the corpus at each length would sort each byte many
times.  Instead each string is filed under an anchor: the smallest hash among
its pieces of ``PIECE`` bytes.  Equal strings have equal anchors, and nearby
strings mostly share one, so a run of them makes one row.  The rounds are:

1. Anchors that occur in one text only are unique, and so is all under them.
2. Runs that are equal as a whole in an earlier text are repeated.
3. For runs that differ but share an anchor, the strings themselves are ranked.

What the first round finds is stored, so that its shuffle, the largest of all,
leaves the disks before the next ones start.

A null text counts as empty.  Ids are integers.  A null id comes after all
others.  Rows that share an id take nothing from each other.  Repeats within
one text stay, and so do texts shorter than ``LENGTH``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from nametrail.llm.storage import materialize
from nametrail.llm.textbuffers import byte_codes, mix, slabs, utf8

LENGTH = 50
PIECE = 28
#: Pieces that start in a string of ``LENGTH`` bytes.
PIECES = LENGTH - PIECE + 1
ANCHOR_BITS = 42
#: Texts are hashed in portions of so many bytes.
PORTION = 1 << 18
#: The id that stands for a null one: greater than all others.
NO_ID = (1 << 63) - 1
_CODES = byte_codes(False)


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the strings of the given (growing) lengths that start at each byte, by doubling."""
    hashes, size, out = _CODES[data], 1, []
    for length in lengths:
        while 2 * size <= length:
            hashes, size = _joined(hashes, size), 2 * size
        out.append(hashes if size == length else _joined(hashes, length - size))
    return out


def _joined(hashes: np.ndarray, step: int) -> np.ndarray:
    """Names for the strings made of the one at each place and the one ``step`` bytes on."""
    if hashes.size <= step:
        return hashes[:0]
    pairs = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
    pairs ^= pairs >> np.uint64(29)
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    pairs ^= pairs >> np.uint64(32)
    return pairs


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def anchored_runs(texts: pa.Array) -> dict[str, np.ndarray]:
    """Runs of strings that share an anchor: text number, first start, count, anchor and hash of the run."""
    data, offsets = utf8(texts)
    if data.size < LENGTH:
        return {name: np.empty(0, np.int64) for name in ("text", "start", "strings", "anchor", "run")}
    pieces, strings = string_hashes(data, (PIECE, LENGTH))
    anchors = _smallest(pieces, PIECES)
    room = np.repeat(offsets[1:], np.diff(offsets))[: strings.size] - np.arange(strings.size)
    at = np.flatnonzero(room >= LENGTH)
    anchor = anchors[at]
    new = np.ones(at.size, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(at) > 1)
    begins = np.flatnonzero(new)
    # Periodic text can keep one anchor for long; runs are cut so that two strings cover them.
    since = np.arange(at.size) - np.repeat(begins, np.diff(np.append(begins, at.size)))
    begins = np.flatnonzero(since % PIECES == 0)
    count = np.diff(np.append(begins, at.size))
    first = at[begins]
    run = mix(strings[first] * np.uint64(31) + strings[first + count - 1] + count.astype(np.uint64))
    text = np.searchsorted(offsets, first, side="right") - 1
    return {
        "text": text,
        "start": first - offsets[text],
        "strings": count,
        # Fewer bits travel faster; an anchor shared by chance only adds a comparison.
        "anchor": (mix(anchor[begins]) >> np.uint64(64 - ANCHOR_BITS)).view(np.int64),
        "run": run.view(np.int64),
    }


def _prints(texts: pa.Array) -> np.ndarray:
    """26 bits of each text's checksum; they tell rows that share an id apart."""
    return np.array([crc32(t.as_buffer()) & 0x3FFFFFF if t.is_valid else 0 for t in texts], np.int64)


def _place(text_print: np.ndarray, start: np.ndarray, strings: np.ndarray | int) -> np.ndarray:
    """The print of a text and a run of strings in it, as one number."""
    return (text_print << 36) | (start << 5) | strings


def _parts(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The print, start and number of strings that ``_place`` put together."""
    return place >> 36, (place >> 5) & 0x7FFFFFFF, place & 31


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their texts compressed, for the way to other executors."""
    for slab in slabs(batches, size=PORTION):
        texts = [zstandard.compress(t.as_buffer(), 1) if t.is_valid else None for t in slab.column("text")]
        yield pa.record_batch([slab.column("doc"), slab.column("rest"), pa.array(texts, pa.binary())], ["doc", "rest", "packed"])


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the column ``text`` again, a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [zstandard.decompress(t.as_buffer()).decode() if t.is_valid else None for t in part.column("packed")]
            yield part.append_column("text", pa.array(texts, pa.string()))


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of every text."""
    for slab in slabs(batches, size=PORTION):
        runs = anchored_runs(slab.column("text"))
        order = np.lexsort((runs["anchor"], runs["text"]))
        text, anchor = runs["text"][order], runs["anchor"][order]
        new = np.ones(order.size, bool)
        new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
        yield pa.record_batch([slab.column("doc").take(pa.array(text[new])), pa.array(anchor[new])], ["doc", "anchor"])


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs under the anchors that a text shares with others."""
    for slab in slabs(_unpacked(batches), size=PORTION):
        runs = anchored_runs(slab.column("text"))
        # An anchor that only another text of the slab shares adds a run without an equal, which is harmless.
        shared = np.isin(runs["anchor"], slab.column("anchors").flatten().to_numpy(zero_copy_only=False))
        runs = {name: values[shared] for name, values in runs.items()}
        place = _place(_prints(slab.column("text"))[runs["text"]], runs["start"], runs["strings"])
        docs = slab.column("doc").take(pa.array(runs["text"]))
        yield pa.record_batch([docs, pa.array(place), pa.array(runs["anchor"]), pa.array(runs["run"])], ["doc", "place", "anchor", "run"])


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and start of every single string in the runs whose place is marked as unsure (negative)."""
    for slab in slabs(_unpacked(batches), size=PORTION):
        data, offsets = utf8(slab.column("text"))
        places = slab.column("places")
        place = places.flatten().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(slab.num_rows), np.diff(places.offsets.to_numpy()))[place < 0]
        prints = _prints(slab.column("text"))
        text_print, start, count = _parts(-place[place < 0])
        own = text_print == prints[text]
        text, start, count = text[own], start[own], count[own]
        text, start = np.repeat(text, count), np.repeat(start, count)
        start += np.arange(start.size) - np.repeat(np.cumsum(count) - count, count)
        (strings,) = string_hashes(data, (LENGTH,))
        found = strings[offsets[text] + start] if start.size else strings[:0]
        docs = slab.column("doc").take(pa.array(text))
        yield pa.record_batch([docs, pa.array(_place(prints[text], start, 1)), pa.array(found.view(np.int64))], ["doc", "place", "string"])


def _cut(as_text: bool):
    """A map over batches that takes the bytes at ``places`` out of each text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(_unpacked(batches), size=PORTION):
            kept, removed, spans = [], [], []
            columns = (slab.column("text"), _prints(slab.column("text")), slab.column("places"), slab.column("strings"))
            for text, text_print, *found in zip(*columns, strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
                change = np.zeros(data.size + 1, np.int64)
                for place in (places.values.to_numpy(zero_copy_only=False) for places in found if places.is_valid):
                    owner, start, count = _parts(place[place > 0])
                    start, count = start[owner == text_print], count[owner == text_print]
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count - 1 + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                left = data[~gone].tobytes()
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            columns = {
                "doc": slab.column("doc"),
                "rest": slab.column("rest"),
                "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    return cut


def without_repeats(texts: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """The ``kept`` bytes of every text, and the number of bytes and spans removed.

    Beside them stand the key as ``doc`` and the other columns in the struct ``rest``.
    With ``as_text`` the kept bytes are text, without characters cut in part.
    """
    rest = F.struct(F.col(key), *(c for c in texts.columns if c not in (key, "text")))
    doc = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc")
    documents = texts.select(doc, rest.alias("rest"), "text")
    # The texts are dealt out by id once: each join with them below reads the same exchange, as it does
    # for ``marks``.  No column that joins can be null, or filters would tell them apart.
    fields = documents.schema
    packed = StructType([fields["doc"], fields["rest"], StructField("packed", BinaryType())])
    by_doc = documents.mapInArrow(_packed, packed).repartition("doc")
    anchors = documents.select("doc", "text").mapInArrow(_anchors, "doc long not null, anchor long not null")
    anchors = anchors.repartition("anchor")
    several = anchors.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    met = anchors.join(several.select("anchor").hint("shuffle_hash"), "anchor")
    met = materialize(met.groupBy("doc").agg(F.collect_list("anchor").alias("anchors")), "anchors", free_shuffles=True)
    shared = met.select(F.coalesce("doc", F.lit(NO_ID)).alias("doc"), F.coalesce("anchors", F.array().cast("array<long>")).alias("anchors"))
    runs = by_doc.join(shared, "doc").mapInArrow(
        _runs, "doc long not null, place long not null, anchor long not null, run long not null"
    )
    whole, anchor = Window.partitionBy("anchor", "run"), Window.partitionBy("anchor")
    ranked = (
        runs.repartition("anchor")
        .withColumn("first", F.min("doc").over(whole))
        .withColumn("low", F.min("run").over(anchor))
        .withColumn("high", F.max("run").over(anchor))
        .where("first < doc OR low < high")
    )
    place = F.when(F.col("first") < F.col("doc"), F.col("place")).otherwise(-F.col("place"))
    marks = ranked.select("doc", place.alias("place")).groupBy("doc").agg(F.collect_list("place").alias("places"))
    strings = by_doc.join(marks, "doc").mapInArrow(_strings, "doc long not null, place long not null, string long not null")
    earlier = strings.withColumn("first", F.min("doc").over(Window.partitionBy("string"))).where("first < doc")
    found = earlier.groupBy("doc").agg(F.collect_list("place").alias("strings"))
    kept = "string" if as_text else "binary"
    rest = documents.schema["rest"].dataType.simpleString()
    schema = f"doc long, rest {rest}, kept {kept}, n_removed long, n_spans long"
    cut = by_doc.join(marks, "doc", "left").join(found, "doc", "left").mapInArrow(_cut(as_text), schema)
    return cut.withColumn("doc", F.col("rest")[key].cast("long"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents, "doc_id").select(
        F.col("doc").alias("doc_id"),
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
