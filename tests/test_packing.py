"""Packed hex text comes back exactly, whatever the text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nametrail.functions.packing import packed, packed_words, unpacked, unpacked_words

# Made up for the test, partly broken on purpose.
TEXTS = [
    None, b"", b"0", b"0x", b"0xab", b"0xAB", b"0xaB12", b"0xabc", b"0x0", b"0X12", b"ab", b"abcd", b"0xzz", b"0xab\n", b"0x ab",
    b"0x" + b"00" * 32, b"0x" + b"9f" * 5000, "0x\u00e9\u4e2d".encode(), b"0x\xff\xfe", b"\x00\x01", b"\x01\xab",
]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "id int, raw binary").withColumn("text", F.col("raw").cast("string"))


def test_any_text_comes_back(texts):
    back = texts.select("id", unpacked(packed(F.col("text"))).cast("binary").alias("back"))
    assert {row.id: row.back and bytes(row.back) for row in back.collect()} == dict(enumerate(TEXTS))


def test_different_texts_stay_different(texts):
    assert texts.select(packed(F.col("text")).alias("p")).distinct().count() == len(TEXTS)


def test_hex_takes_half_the_room(texts):
    long = texts.where(F.length("text") > 60).select(F.octet_length(packed(F.col("text"))).alias("n"), F.octet_length("text").alias("was"))
    assert all(row.n == row.was // 2 for row in long.collect())


def test_lists_of_words_come_back_or_are_left_alone(spark):
    word, other = "0x" + "9f" * 32, "0x" + "00" * 32
    whole = [[word], [word, other], [word, other, word, word]]
    odd = [None, [], [None], [word, None], [""], ["0x"], [word.upper()], [word[:-2]], [word[2:]], [word + word[2:]], [word[:34], "0x" + word[34:]], [word] * 5, [word + "," + word], [word + "\n"]]
    rows = spark.createDataFrame([(i, words) for i, words in enumerate(whole + odd)], "id int, words array<string>")
    back = {row.id: row.back for row in rows.select("id", unpacked_words(packed_words(F.col("words"))).alias("back")).collect()}
    assert back == dict(enumerate(whole + [None] * len(odd)))
