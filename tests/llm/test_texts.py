"""Text operators against brute force, on made-up texts that include odd ones."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from nametrail.llm import bpe, fingerprints, near_duplicates, quality_classifier, repeated_passages, source_mixing
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, source string, row string"


def _words(draw, n):
    return [draw.choice("abcdefghij") + str(draw.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, near copies, exact copies, a shared passage, blanks and a very long one."""
    draw = random.Random(7)
    out = [None, "", " \n\t", "one", "One two", "one TWO", "é" * 60, "ab" * 400, " ".join(_words(draw, 30_000))]
    passage = " ".join(_words(draw, 20))
    for n in range(12):
        base = _words(draw, draw.choice([20, 80, 400]))
        out.append(" ".join(base[: len(base) // 2] + [passage] * (n % 2) + base[len(base) // 2 :]))
        for _ in range(n % 4):
            edited = list(base)
            edited[draw.randrange(len(base))] = "edit"
            out.append(" ".join(edited))
        out.append(out[-1])
    return dict(enumerate(out, start=3))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(n, text, None if n % 5 == 0 else f"s{n % 2}", "extra") for n, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def _links(sets):
    """Pairs of alike texts, by comparing all pairs."""
    return {
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }


def _groups(texts):
    """Set size and group of every text."""
    sets = {n: _shingles(text) for n, text in texts.items()}
    group = {n: n for n in texts}
    links = _links(sets)
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {n: (len(sets[n]), group[n]) for n in texts}


def test_groups_of_similar_texts(documents, texts):
    got = {row.doc: (row.n_shingles, row.component) for row in near_duplicates.similar_groups(documents, "doc_id").collect()}
    assert got == _groups(texts)


def test_groups_of_texts_around_common_passages(spark):
    """Made-up texts that hold much of one of two passages, so that many pairs lie close to the threshold."""
    draw = random.Random(11)
    passages = [_words(draw, 60), _words(draw, 45)]
    texts = {}
    for n in range(160):
        passage = passages[n % 2][draw.randrange(12) :]
        texts[n] = " ".join([*_words(draw, draw.randrange(14)), *passage, *_words(draw, draw.randrange(14))])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {row.doc: (row.n_shingles, row.component) for row in near_duplicates.similar_groups(rows, "doc_id").collect()}
    expected = _groups(texts)
    assert 10 < len({component for _, component in expected.values()}) < 150
    assert got == expected
    # The last step alone must find every link too.
    sets = rows.select(F.col("doc_id").alias("doc"), "text").mapInArrow(near_duplicates._sets, near_duplicates.SETS)
    pairs = near_duplicates._open_pairs(sets.select("doc", F.col("doc").alias("component")), sets)
    found = {tuple(sorted(row)) for row in near_duplicates._linked(pairs, sets).collect()}
    assert found == _links({n: _shingles(text) for n, text in texts.items()})


def test_passages_of_earlier_texts_are_cut(documents, texts):
    seen, expected = set(), {}
    for n in sorted(texts):
        data = (texts[n] or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        expected[n] = (bytes(c for c, x in zip(data, gone) if not x), sum(gone), len(re.findall(b"\1+", gone)))
    got = repeated_passages.without_repeats(documents, "doc_id").collect()
    assert {row.doc: (bytes(row.kept), row.n_removed, row.n_spans) for row in got} == expected


def test_ids_match_the_tokenizer_and_decode_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    odd = ["a  <|endoftext|> b\n\n c", "\x1c\x85 x  y", "it's I'LL 12³ ½ 漢字 é 😀\r\n\t ", "\x00 <|endoftext|>"]
    rows = [(text,) for text in [*texts.values(), *odd]]
    frame = spark.createDataFrame(rows, "text string").withColumn("original", F.col("text"))
    for row in bpe.decoded(bpe.encoded(frame, definition), definition).collect():
        wanted = tokenizer.encode(row.original or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        assert row.text == (row.original or "")


def test_fingerprints_keep_the_rightmost_smallest_hash_of_each_window(spark, documents, texts):
    rows = documents.select("text", fingerprints.fingerprint(F.col("text")).alias("print"))
    rows = rows.select("text", fingerprints.positions(F.col("print")).alias("at"), fingerprints.hashes(F.col("print")).alias("hashes"))
    same = {}
    for row in rows.collect():
        grams = max(len((row.text or "").split()) - fingerprints.GRAM + 1, 1)
        # Every window of hashes holds a chosen one.
        assert all(b - a <= fingerprints.WINDOW for a, b in zip([-1, *row["at"]], [*row["at"], grams]))
        assert same.setdefault(row.text, row.hashes) == row.hashes


def test_neighbours_wrap_around(spark):
    rows = spark.createDataFrame([(n * n, str(n)) for n in range(1000)], "id long, text string").repartition(4)
    got = {row.id: row.next_text for row in fingerprints.with_next(rows, "id", ["text"]).collect()}
    assert got == {n * n: str((n - 1) % 1000) for n in range(1000)}


def test_every_prefix_of_the_mixture_holds_the_weights(spark):
    sizes = {"a": 900, "b": 500, None: 300}
    rows = [(f"{source}{n}", source) for source, size in sizes.items() for n in range(size)]
    weights = spark.createDataFrame([("a", 0.6), ("b", 0.3), (None, 0.1)], "source string, weight double")
    placed = source_mixing.mixed(spark.createDataFrame(rows, "id string, source string"), weights, "source", "id", 10)
    placed = placed.select("row.*", "slot", "place").toPandas().sort_values(["slot", "place"])
    assert sorted(placed["id"]) == sorted(name for name, _ in rows)
    blocks = placed.drop_duplicates("slot")
    assert blocks["slot"].tolist()[:150] == list(range(150))
    for source, weight in (("a", 0.6), ("b", 0.3)):
        held = (blocks["source"] == source).cumsum().to_numpy()[:150]
        assert np.all(np.abs(held - weight * np.arange(1, 151)) < 1)


def test_the_mixture_keeps_uneven_weights_however_long_it_is(spark):
    """A third in one source, 19 equal others and a rare one: no short cycle holds these shares."""
    weights = {"third": 1 / 3, "rare": 0.00086} | {f"s{n:02}": (2 / 3 - 0.00086) / 19 for n in range(19)}
    length = 60_000
    steps = source_mixing.group_steps(spark.createDataFrame(list(weights.items()), "source string, weight double"))
    blocks = steps.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(length // 2))))
    placed = blocks.select("source", source_mixing.slot_of(F.col("block"), F.col("steps")).alias("slot")).where(F.col("slot") < length)
    placed = placed.toPandas().sort_values("slot")
    assert placed["slot"].tolist() == list(range(length))
    for source, weight in weights.items():
        held = (placed["source"] == source).cumsum().to_numpy()
        assert np.abs(held - weight * np.arange(1, length + 1)).max() < (1 if source == "third" else 1.7)


def test_classifier_tells_held_out_junk_from_prose(spark):
    draw = random.Random(3)
    good = [" ".join(f"{w}." if n % 9 == 8 else w for n, w in enumerate(_words(draw, 60))) for _ in range(300)]
    junk = [" ".join(f"{w.upper()}!!" for w in _words(draw, 60)) for _ in range(300)]
    rows = [(n, text, int(n < 300)) for n, text in enumerate([*good, *junk])] + [(1000, None, None), (1001, "", 1)]
    frame = spark.createDataFrame(rows, "id long, text string, label int")
    held = quality_classifier.held_out("id")
    model = quality_classifier.train(frame, frame.where(~held), "id", "label")
    scores = {row.id: row.score for row in quality_classifier.score(frame, "id", model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    tested = [row.id for row in frame.where(held & F.col("text").isNotNull() & (F.col("text") != "")).collect()]
    assert np.mean([(scores[n] >= 0.5) == (n < 300) for n in tested]) > 0.95


@pytest.mark.parametrize("columns", ["doc_id long, text string, source string, row string"])
def test_empty_tables_give_empty_results(spark, columns):
    empty = spark.createDataFrame([], columns)
    assert near_duplicates.similar_groups(empty, "doc_id").count() == 0
    assert repeated_passages.without_repeats(empty, "doc_id").count() == 0
    assert fingerprints.with_next(empty, "doc_id", ["text"]).count() == 0
    weights = source_mixing.smoothed_weights(empty, "source")
    assert source_mixing.mixed(empty, weights, "source", "doc_id").count() == 0


def test_passages_with_null_and_shared_ids(spark):
    """A null id comes last, and rows that share an id take nothing from each other."""
    draw = random.Random(12)
    shared, other, third = (" ".join(_words(draw, 30)) for _ in range(3))
    rows = [(None, f"n {shared} # {other}"), (None, f"m {third}"), (4, f"x {shared}"), (4, f"y {shared} % {third}"), (9, f"z {shared}"), (9, f"z {shared}")]
    frame = spark.createDataFrame(rows, "id long, text string").withColumn("kept", F.lit(1))
    got = {(row.doc, row.rest.kept, bytes(row.kept).decode()) for row in repeated_passages.without_repeats(frame, "id").collect()}
    assert got == {(None, 1, f"n# {other}"), (None, 1, "m"), (4, 1, f"x {shared}"), (4, 1, f"y {shared} % {third}"), (9, 1, "z")}


def test_classifier_features_are_all_runs_of_one_to_three_words():
    texts = ["big dog ran far", "dog big ran far", "one", "", None, "ends here"]
    cells, owner = quality_classifier.ngram_cells(pa.array(texts))
    # words and shapes have the same number of runs
    runs = [2 * sum(max(len((text or "").split()) - n, 0) for n in range(3)) for text in texts]
    assert np.bincount(owner, minlength=len(texts)).tolist() == runs
    first, second = (set(cells[owner == n].tolist()) for n in (0, 1))
    # the same words in another order share single words, but not the pairs and triples around the change
    assert len(first - second) >= 4 and first & second
