"""Exact copies, fill-in-middle texts and importance resampling against brute force, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from nametrail.llm import exact_copies, fill_in_middle, importance_sampling
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, row string, first_key string, rank long, part string"


def _frame(spark, texts):
    """One row per (id, text) with extra columns named like those that the operators add."""
    return spark.createDataFrame([(n, text, "a", "b", 7, "c") for n, text in texts], SCHEMA).repartition(5)


def _texts():
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghij") * draw.randrange(1, 4) + draw.choice(["", "X", "é", "7", "漢"])
    out = [None, "", " ", "\t \n", "a\xa0b", "a b", "a\x0b\x0c b", " a b", "x <S> y", "<P", "<M>", "Ab" * 70_000, "1-" * 40_000]
    out.append(" ".join(word() for _ in range(60_000)))
    out.append("😀" * 3 + "\x1c\x85  z")
    for _ in range(120):
        out.append(" ".join(word() for _ in range(draw.randrange(1, 60))))
    head = " ".join(word() for _ in range(200))
    # Equal length and equal head, but another end.
    out += [head + "x", head + "y", head + "x", head.replace(" ", "\n") + "y"]
    return out + out[15:60:3]


@pytest.fixture(scope="module")
def texts():
    ids = random.Random(6).sample(range(10**6), 400)
    return [(n, text) for n, text in zip(ids, _texts())] + [(None, "a b"), (-5, "unlike"), (-5, "unlike")]


def test_one_row_of_each_group_of_equal_texts_is_kept(spark, texts):
    groups = {}
    for n, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(n)
    expected = Counter()
    for ids in groups.values():
        first = min((n for n in ids if n is not None), default=None)
        expected.update((n, first, len(ids)) for n in ids)
    rows = exact_copies.copies(_frame(spark, texts), "doc_id", "text").collect()
    assert Counter((row["row"].doc_id, row.first_key, row.group_size) for row in rows) == expected
    kept = [row for row in rows if row.kept]
    assert len(kept) == len(groups) and all(row["row"].doc_id == row.first_key for row in kept)
    assert {row["row"].part for row in rows} == {"c"}


def test_bitmaps_miss_no_repeated_key(spark):
    """However few bits there are, a key that two rows have is always found."""
    keys = spark.range(2000).select(F.when(F.col("id") < 300, F.col("id") % 150).otherwise(F.col("id") * 7919 - 8_000_000).alias("key"))
    for bits, most in ((1 << 26, 0), (1 << 8, 1700)):
        bitmap = exact_copies.repeated_keys(keys, bits)
        found = exact_copies.with_repeated(keys, F.col("key"), bitmap, bits).where("repeated")
        assert found.where("key between 0 and 149").count() >= 300
        assert found.where("key not between 0 and 149").count() <= most


def _middle(n, text):
    """Form, cuts and output of a text, token by token."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if n is None else n}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_between_tokens_and_restored(spark, texts):
    made = fill_in_middle.middle_last(_frame(spark, texts), "doc_id", "text")
    rows = made.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    got = Counter((row["row"].doc_id, row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.again) for row in rows)
    assert got == Counter((n, *_middle(n, text), text or "") for n, text in texts)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}


def test_boundaries_pick_a_container_for_every_density():
    draw = random.Random(8)
    sparse = "".join(draw.choice("abcdefghijkl" * 20 + " ") for _ in range(fill_in_middle.SPAN))
    text = sparse + "." * fill_in_middle.SPAN + "".join(draw.choice("ab. ") for _ in range(fill_in_middle.SPAN)) + "end"
    ends = fill_in_middle.Boundaries(text)
    assert [type(x).__name__ for x in ends.containers] == ["Listed", "Runs", "Bitmap", "Bitmap"]
    tokens = [match.end() for match in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
    assert len(ends) == len(tokens)
    for n in [1, 2, len(tokens) - 1, len(tokens), *draw.sample(range(1, len(tokens)), 3000)]:
        assert ends.after(n) == tokens[n - 1]
    assert ends.after(0) == 0


def _features(text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1)]
    return words, [crc32(gram.encode()) % 10_000 for gram in grams]


def _draw(texts, target, percent):
    """Score and rank of every row, by sorting all rows."""
    s, t = Counter(), Counter()
    for _, text in texts:
        s.update(_features(text)[1])
    for text in target:
        t.update(_features(text)[1])
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000))))
    rows, eligible = [], []
    for n, text in texts:
        words, buckets = _features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{'' if n is None else n}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([n, len(buckets), weight, score, None])
        if len(words) >= 20 and n is not None:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("percent", [5, 60, 0])
def test_the_draw_takes_the_highest_scores(spark, texts, percent, monkeypatch):
    monkeypatch.setattr(importance_sampling, "PIECE", 5000)
    target = [text for _, text in texts[20:40]] + [None, ""]
    found = importance_sampling.resampled(
        _frame(spark, texts), "doc_id", "text", spark.createDataFrame([(text,) for text in target], "text string"), percent
    )
    got = Counter((row["row"].doc_id, row.n_features, row.weight, row.score, row["rank"]) for row in found.collect())
    assert got == _draw(texts, target, percent)


def test_features_are_the_same_in_pieces(monkeypatch):
    text = " ".join(_texts()[15:60]) + "é" * 9000 + " a b"
    whole = Counter(_features(text)[1])
    for piece in (1, 7, 4097, 1 << 20):
        monkeypatch.setattr(importance_sampling, "PIECE", piece)
        parts = list(importance_sampling.features(text.encode()))
        assert Counter(int(b) for _, buckets in parts for b in buckets) == whole
        assert sum(words for words, _ in parts) == len(_features(text)[0])


def test_the_nth_smallest_number_is_found_among_ties_and_extremes(spark):
    draw = random.Random(9)
    values = [draw.randrange(-(2**63), 2**63) for _ in range(50)] + [3] * 40 + [-(2**63), 2**63 - 1, 4, 4]
    rows = spark.createDataFrame([(value,) for value in values], "value long").cache()
    for n in (1, 60, 94):
        assert importance_sampling.nth_smallest(rows, "value", n) == sorted(values)[n - 1]


def test_empty_tables_have_no_copies_middles_or_draws(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.copies(empty, "doc_id", "text").count() == 0
    assert fill_in_middle.middle_last(empty, "doc_id", "text").count() == 0
    assert importance_sampling.resampled(empty, "doc_id", "text", empty.select("text")).count() == 0
