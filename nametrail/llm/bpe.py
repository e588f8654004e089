"""Byte-level BPE encoding through a table of distinct words, and decoding.

A byte-level BPE never merges across the words its split pattern cuts, so a
word always gets the same ids.  Every task splits its texts, keeps a table of
the distinct words it has met, encodes each of them once, and puts the ids back
by position.  The table is emptied when it holds ``TABLE_WORDS`` words, so its
memory is bounded.  Decoding looks up the bytes of every id in the vocabulary.

Strings of added tokens (such as an end-of-text mark) inside a text get their
own id, as the tokenizer itself does it.  A null text counts as empty and has
no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from nametrail.llm.textbuffers import slabs

#: The split pattern of the vocabulary, with white space spelled out.
WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same split for texts of ASCII and Latin letters, where the shorthands mean the same; it is faster.
LATIN = re.compile(r"[^\t\n\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]")
LATIN_WORD = re.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_]+|\d+|(?:[^\s\w]|_)+)|\s+(?!\S)|\s+")
TABLE_WORDS = 1 << 17
#: Texts are split and encoded in portions of so many bytes.
PORTION = 1 << 18


class Vocabulary:
    """A tokenizer file with its split of texts into words and the bytes of every id."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = regex.compile(WORD)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: np.uint32(n).tobytes() for n, token in added.items()}
        marks = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None

    def split(self, text: str) -> list[str]:
        """The words of ``text``; added tokens stand alone."""
        words = self.words if LATIN.search(text) else LATIN_WORD
        if not any(mark in text for mark in self.added):
            return words.findall(text)
        return [w for n, part in enumerate(self.marks.split(text)) for w in ([part] if n % 2 else words.findall(part))]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(word.ids, "<u4").tobytes() for word in found]

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes each id stands for."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        # Byte-level vocabularies write the other bytes as the characters from 256 on.
        back = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}
        added = {np.frombuffer(n, "<u4")[0]: text for text, n in self.added.items()}
        pieces = []
        for n in range(self.tokenizer.get_vocab_size()):
            token = self.tokenizer.id_to_token(n) or ""
            pieces.append(added[n].encode() if n in added else bytes(back[c] for c in token))
        return pieces


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    # Every core has a task of its own; threads inside a task would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Vocabulary(definition)


def encoded(texts: DataFrame, definition: str) -> DataFrame:
    """The rows of ``texts`` with ``ids`` (little-endian 32-bit integers) in place of ``text``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _vocabulary(definition), {}
        for slab in slabs(batches, size=PORTION):
            split = [vocabulary.split(text or "") for text in slab.column("text").to_pylist()]
            words = set().union(*split)
            if len(known) + len(words) > TABLE_WORDS:
                known = {}
            new = list(words - known.keys())
            known.update(zip(new, vocabulary.encode(new), strict=True))
            ids = [b"".join(map(known.__getitem__, words)) for words in split]
            yield slab.drop_columns("text").append_column("__ids", pa.array(ids, pa.binary()))

    rest = [field for field in texts.schema.fields if field.name != "text"]
    made = texts.mapInArrow(encode, StructType([*rest, StructField("__ids", BinaryType())]))
    return made.withColumnRenamed("__ids", "ids")


def decoded(encodings: DataFrame, definition: str) -> DataFrame:
    """The input with the column ``text`` added, decoded from ``ids``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _vocabulary(definition).pieces
        for slab in slabs(batches, "ids", PORTION):
            texts = [
                b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                for ids in slab.column("ids").to_pylist()
            ]
            yield slab.append_column("text", pa.array(texts, pa.string()))

    return encodings.mapInArrow(decode, StructType([*encodings.schema.fields, StructField("text", StringType())]))


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    The tokenizer file defaults to the byte-level one in ``$TOKENIZER_DIR``.
    """
    definition = read_definition(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decoded(encoded(documents, definition), definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
