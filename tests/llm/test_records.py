"""Vectors, pages, archives and tool calls, on made-up rows that include odd ones."""

import json
import re

import numpy as np
from nametrail.llm import page_text, tool_calls, vector_search, web_archive

MENU = "<nav><a href='/'>Home</a></nav>"


def test_search_equals_brute_force(spark):
    made = np.random.default_rng(5).normal(size=(300, 8)).round(2)
    rows = [(n, [float(x) for x in vector]) for n, vector in enumerate(made)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 8), (303, [None] * 8), (None, rows[1][1])]
    index = vector_search.quantized(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v", 1024)
    got = vector_search.top_k(index, index.where("vec_id % 50 = 0"), 5, block_queries=3).collect()
    exact = np.floor(1024 * np.array([v for _, v in rows[:301]], np.float32).astype(float)).astype(int)
    for query in range(0, 301, 50):
        order = sorted((-int(exact[query] @ exact[n]), n) for n in range(301) if n != query)[:5]
        found = sorted((row.rank, row.vec_id, row.score) for row in got if row.query_id == query)
        assert found == [(rank, n, -score) for rank, (score, n) in enumerate(order, start=1)]


def test_main_text_of_marked_and_unmarked_articles(spark):
    marked = f"<html><head><title>T</title></head><body>{MENU}<article><h1>A &amp; B</h1><p>x<b>y</b>\n z<p>q<br>r" \
        "<div class='comments'>no</div></article><footer>f</footer><script>'</p>'</script></body></html>"
    plain = "<body><div class='top'>Read us daily</div><div class='text'><p>Story {0}</p></div><form>go</form></body>"
    pages = [(1, "http://a/1", marked), (2, None, None), (3, "http://a/2", "")]
    pages += [(n, f"http://b/{n}", plain.format(n)) for n in range(10, 18)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {row.page_id: row.text for row in page_text.extracted(frame).collect()}
    assert got == {1: "A & B\nxy z\nq r", 2: "", 3: ""} | {n: f"Story {n}" for n in range(10, 18)}


def test_no_block_of_queries_stays_in_the_plan(spark):
    rows = spark.createDataFrame([(n, [float(n), 1.0]) for n in range(20)], "id long, v array<float>")
    index = vector_search.quantized(rows, "id", "v", 16)
    found = vector_search.top_k(index, index, 3, block_queries=5)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert found.count() == 60


def _texts(spark, pages):
    frame = spark.createDataFrame([(n, "http://a/", page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    return [row.text for row in page_text.extracted(frame).orderBy("page_id").collect()]


def test_constant_lines_inside_articles_are_template(spark):
    """Made-up pages whose articles all hold one line between paragraphs, at changing places."""
    line = "<p>Read more stories like this one every week.</p>"
    told = [[f"Part {k} of story {n}" for k in range(1 + n % 4)] for n in range(12)]
    pages = [f"<article id='post-{n}'><p>{'</p><p>'.join(t)}</p>{line}<p>End {n}</p></article>" for n, t in enumerate(told)]
    assert _texts(spark, pages) == ["\n".join([*t, f"End {n}"]) for n, t in enumerate(told)]


def test_marks_that_only_mention_furniture_hide_no_article(spark):
    pages = [
        "<body class='has-sidebar'><article><p>text</p></article></body>",
        "<div class='content-with-sidebar'><article><p>text</p></article></div>",
        "<article class='post has-comments'><p>text</p></article>",
        "<div class='sidebar'><div id='main' class='search'><p>text</p></div></div>",
        "<body class='search'><div class='no-comments'><p>text</p></div><div class='site-footer'>no</div></body>",
        "<main><p>text</p><div class='comments-area'><article class='comment'>no</article></div></main>",
    ]
    frame = spark.createDataFrame([(n, f"http://h{n}/", page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    assert {row.page_id: row.text for row in page_text.extracted(frame).collect()} == dict.fromkeys(range(len(pages)), "text")


def test_copies_of_a_page_make_no_template(spark):
    """Made-up pages: exact copies beside a shorter page, and versions of one page that differ in their date."""
    short, long = ("".join(f"<p>Paragraph {name}{k}</p>" for k in range(size)) for name, size in (("a", 3), ("b", 5)))
    assert [text.count("Paragraph") for text in _texts(spark, [short, *[long] * 4])] == [3, 5, 5, 5, 5]
    dated = [f"<div>{n} May 2024</div>{long}" for n in range(1, 7)]
    assert [text.count("Paragraph") for text in _texts(spark, dated)] == [5] * 6
    mixed = [*(f"<p>Other story {n}</p>" for n in range(6)), *dated]
    assert [text.count("Paragraph") for text in _texts(spark, mixed)] == [0] * 6 + [5] * 6


def test_template_lines_are_counted_exactly_however_pages_are_dealt(spark):
    """Made-up pages: one line on 85 of 100 pages, which is template, and one on 75, which is not."""
    rows = []
    for n in range(100):
        lines = [f"Story {n}", *["Read more every week."] * (n >= 15), *["Filed under weather."] * (n < 75), f"End {n}"]
        rows.append((n, "http://a/", "".join(f"<p>{line}</p>" for line in lines)))
    expected = {n: "\n".join([f"Story {n}", *["Filed under weather."] * (n < 75), f"End {n}"]) for n in range(100)}
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    for dealt in (frame.coalesce(1), frame.repartition(7), frame.repartitionByRange(3, "page_id")):
        assert {row.page_id: row.text for row in page_text.extracted(dealt).collect()} == expected


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a/é", "<p>é</p>"), (2, "u\r\nx", "<p>é</p>"), (3, None, None), (4, "v", ""), (9, "w", "z" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = web_archive.write_packages(web_archive.with_first_copy(frame), str(tmp_path)).collect()
    packages = spark.createDataFrame(written, "package string")
    got = {row.page_id: row for row in web_archive.read_packages(packages).collect()}
    texts = {n: (html or "").encode() for n, _, html in pages}
    assert {n: row.url for n, row in got.items()} == {n: url for n, url, _ in pages}
    assert {n: row.refers_to for n, row in got.items()} == {2: None, 5: 2, 3: None, 4: 3, 9: None}
    for n, row in got.items():
        assert row.payload_digest == web_archive.sha1_base32(texts[n]) and row.payload_bytes == len(texts[n])
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == texts[n]


def test_archives_are_smaller_than_their_pages(spark, tmp_path):
    pages = [(n, "http://a/", f"<p>Story {n}</p>" + "<li>All the news of the week</li>" * 2000) for n in range(9)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = web_archive.write_packages(web_archive.with_first_copy(frame), str(tmp_path)).checkpoint()
    assert sum(path.stat().st_size for path in tmp_path.glob("*.wacz")) < sum(len(html) for _, _, html in pages) / 10
    assert {(row.page_id, bytes(row.payload).decode()) for row in web_archive.read_packages(packages).collect()} == {(n, html) for n, _, html in pages}


def test_calls_are_linked_ordered_and_checked(spark):
    # Calls and results made up for the test.
    calls = [
        ("c", 1, "a", "add", '{"y": 2, "x": 1}', []),
        ("c", 2, "b", "add", '{"x": "1"}', ["a"]),
        ("c", 3, "d", "sub", "nope", ["a", "b"]),
        ("c", 4, "e", "add", None, ["f"]),
        ("c", 5, "f", "add", '{"x": 1, "y": 2, "z": 3}', ["e"]),
        ("c", 1, "a", "add", '{"y": 2, "x": 1}', []),
    ]
    schema = "conversation string, position int, call_id string, tool string, arguments string, uses array<string>"
    results = spark.createDataFrame([("c", 9, "a", "3")], "conversation string, position int, call_id string, content string")
    tools = spark.createDataFrame(
        [("add", {"x": "integer", "y": "integer"}, ["x", "y"])], "tool string, parameters map<string,string>, required array<string>"
    )
    got = {row.call_id: row for row in tool_calls.link_calls(spark.createDataFrame(calls, schema), results, tools).collect()}
    assert {n: row.step for n, row in got.items()} == {"a": 0, "b": 1, "d": 2, "e": None, "f": None}
    assert got["a"].copies == 2 and got["a"].faults == []
    assert got["a"].line == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","tool":"add"}'
    assert got["b"].faults == ["missing argument y", "no result", "wrong type of argument x"]
    assert "unknown tool" in got["d"].faults and "arguments are not an object" in got["d"].faults
    assert "unknown argument z" in got["f"].faults and json.loads(got["f"].line)["uses"] == ["e"]


def test_no_call_or_result_is_lost(spark):
    # Repeated ids and results without a call, made up for the test.
    empty, none = [], None
    calls = [("c", 1, "a", "add", "{}", empty), ("c", 1, "a", "add", "{}", empty), ("c", 2, "a", "sub", "{}", empty), (none, none, none, none, none, none)]
    results = [("c", 3, "a", "first"), ("c", 4, "a", "second"), ("c", 5, "z", "orphan"), ("c", 5, "z", "orphan"), ("c", 6, "y", none), (none, none, none, "nobody")]
    frames = [
        spark.createDataFrame(calls, "conversation string, position int, call_id string, tool string, arguments string, uses array<string>"),
        spark.createDataFrame(results, "conversation string, position int, call_id string, content string"),
        spark.createDataFrame([("add", {}, []), ("sub", {}, [])], "tool string, parameters map<string,string>, required array<string>"),
    ]
    got = [(row.position, row.copies, json.loads(row.line)) for row in tool_calls.link_calls(*frames).collect()]
    told = {(position, copies, line.get("tool"), line.get("result")) for position, copies, line in got}
    assert told == {(1, 3, "add", "first"), (2, 1, "sub", None), (4, 1, None, "second"), (5, 2, None, "orphan"), (None, 1, None, "nobody")}
    assert len(got) == len(told)


def test_archive_records_have_the_headers_that_the_format_requires():
    record = web_archive.read_record(web_archive._record(7, "http://a.example/", b"page", None))
    assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= record.keys()
    assert re.fullmatch(r"\d{4}(-\d\d){2}T\d\d(:\d\d){2}Z", record["WARC-Date"])
