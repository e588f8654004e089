"""Main text of web pages, by wrappers induced from the pages of each host.

Pages of one host are made from one template.  Their element trees are aligned
by simple tree matching: blocks match when they have the same tag, and the
blocks inside them are paired in order so that most match, equal texts first.
A text that stands in the same place on nearly all pages is template, inside an
article as well; what the pages fill in differently are the slots.  Pages with
the same texts count once, so copies of a page do not make it a template.  The
pages of a host are merged in parts and the parts in turn, one wrapper after the
other, so a host of any size is shared among tasks that hold two wrappers each.

A page's text is taken from its slots: those of its article where it marks one,
and without those that their tag, role, class or id marks as menu, header,
footer, sidebar, notice, advert, form or comments.  Where hardly more than a
date differs, the host holds versions of one page, and all of its text stays.

Text comes in blocks joined by a newline, with character references decoded
and white space within a block turned into one space.  A null or empty page
has an empty text.  A page without a url shares a wrapper with its like.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from functools import lru_cache, reduce
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nametrail.llm.storage import materialize
from nametrail.llm.textbuffers import slabs

#: Different pages a host must have before any text counts as template.
TEMPLATE_PAGES = 4
#: Share of a host's pages that must hold a text for it to be template.
TEMPLATE_SHARE = 0.8
#: Parts of a host that are merged at once, step by step.
PARTS = (1024, 32, 1)
#: Levels of blocks that are compared.
LEVELS = 100
#: Blocks of longer lists are paired piece by piece.
PIECE = 500

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>",
    re.S | re.I,
)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of the same kind.
ENDS = {name: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for name in group}
FURNITURE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
_WORD = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widgets?|header|masthead|footer|comments?|commentlist|respond|replies|disqus"
    r"|share|sharing|social|related|recommended|complementary|contentinfo|search)"
)
#: Whole names only: ``site-footer`` is a footer, but ``has-sidebar`` tells of a page that has one.
FURNITURE = re.compile(
    rf"(?:^|\s)(?:(?:site|page|main|top|bottom|primary|secondary|global)[_-]+)?{_WORD}"
    rf"(?:[_-]+(?:{_WORD}|area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|posts?|section|signup|wrap|wrapper))*(?:$|\s)",
    re.I,
)
#: Articles that are single comments on another.
COMMENT = re.compile(r"(?:^|\s)comment(?:-body)?(?:$|\s)", re.I)
ARTICLE = re.compile(r"(?:^|\s)(?:main|article|article-body|post-content|entry-content)(?:$|\s)", re.I)
#: A short block with a year, a date in digits or a time.
DATED = re.compile(r"(?=.{1,40}\Z).*(?:\b(?:19|20)\d\d\b|\d[:/.-]\d)", re.S)


class Node:
    """An element: tag, marks (class, id and role) and its texts and elements in order."""

    __slots__ = ("tag", "marks", "parts", "parent", "article", "around", "inner")

    def __init__(self, tag: str, marks: str = "", parent: Node | None = None):
        self.tag, self.marks, self.parts, self.parent = tag, marks, [], parent
        self.article = tag == "main" or (tag == "article" and not COMMENT.search(marks)) or bool(marks and ARTICLE.search(marks))
        #: Whether an article lies inside.
        self.around = False
        if self.article:
            while parent is not None and not parent.around:
                parent.around = True
                parent = parent.parent

    @property
    def furniture(self) -> bool:
        """Whether tag or marks tell that this is not text; marks never hide an article or what is around it."""
        if self.tag in FURNITURE_TAGS:
            return True
        if not self.marks or self.article or self.around or self.tag in ("html", "body", "article"):
            return False
        return bool(FURNITURE.search(self.marks))


def parse(page: str) -> Node:
    """The element tree of a page; elements left open end with their parent."""
    root = node = Node("html")
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            node.parts.append(page[at : token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if token[2]:
            node = _closed(node, {tag}, frozenset())
            continue
        if tag in ENDS:
            node = _closed(node, ENDS[tag], {"ul", "ol", "dl", "table", "article", "section", "div", "body"})
        elif tag in BLOCKS:
            node = _closed(node, {"p"}, BLOCKS - {"p"})
        marks = " ".join(next(filter(None, found), "") for found in MARKS.findall(token[4])) if token[4] else ""
        child = Node(tag, marks, node)
        node.parts.append(child)
        if tag not in VOID and not token[4].endswith("/"):
            node = child
    if at < len(page):
        node.parts.append(page[at:])
    return root


def _closed(node: Node, tags: Iterable[str], within: Iterable[str]) -> Node:
    """The parent of the nearest open element named in ``tags``, if none of ``within`` lies between."""
    at = node
    while at.parent is not None:
        if at.tag in tags:
            return at.parent
        if at.tag in within:
            break
        at = at.parent
    return node


def blocks(nodes: list[Node], dropped: set[int]) -> list[str]:
    """The texts of the blocks under ``nodes``, without furniture and what stands directly in ``dropped`` nodes."""
    out, words, stack = [], [], list(reversed(nodes))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            words.append(part)
        elif part is None:
            out.append("".join(words))
            words = []
        elif part.tag == "br":
            words.append(" ")
        elif not part.furniture:
            if part.tag in BLOCKS:
                stack.append(None)
            stack.extend(x for x in reversed(part.parts) if id(part) not in dropped or isinstance(x, Node))
            if part.tag in BLOCKS:
                stack.append(None)
    out.append("".join(words))
    return [text for block in out if (text := " ".join(html.unescape(block).split()))]


def articles(root: Node) -> list[Node]:
    """The outermost elements marked as article."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, Node) and not node.furniture:
            if node.article:
                found.append(node)
            else:
                stack.extend(reversed(node.parts))
    return found


def own_parts(node: Node) -> tuple[str, list[Node], list[Node]]:
    """The text directly in a block, the elements that hold it, and the blocks inside; without furniture."""
    texts, holders, inner, stack = [], [node], [], list(reversed(node.parts))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            texts.append(part)
        elif part.tag == "br":
            texts.append(" ")
        elif not part.furniture:
            if part.tag in BLOCKS:
                inner.append(part)
            else:
                holders.append(part)
                stack.extend(reversed(part.parts))
    return " ".join("".join(texts).split()), holders, inner


def outline(node: Node, levels: int = LEVELS) -> tuple:
    """A block as wrappers see it: tag, checksum of its own text, pages with that text, and the blocks inside."""
    text, _, inner = own_parts(node)
    node.inner = inner if levels else []
    children = tuple(outline(part, levels - 1) for part in node.inner)
    return (node.tag, crc32(text.encode("utf-8", "replace")) if text else None, int(bool(text)), children)


def aligned(left: tuple, right: tuple) -> tuple[int, list]:
    """Simple tree matching of two lists of blocks: the score, and the pairs with the pairs inside them."""
    pairs, total = [], 0
    start, stop = 0, 0
    shortest = min(len(left), len(right))
    while start < shortest and _same_leaf(left[start], right[start]):
        pairs.append((start, start, []))
        start += 1
    while stop < shortest - start and _same_leaf(left[-1 - stop], right[-1 - stop]):
        stop += 1
        pairs.append((len(left) - stop, len(right) - stop, []))
    total = 8 * len(pairs)
    for at in range(start, shortest - stop, PIECE):
        last = at + PIECE >= shortest - stop
        a = left[at : len(left) - stop if last and len(left) - at < 2 * PIECE else at + PIECE]
        b = right[at : len(right) - stop if last and len(right) - at < 2 * PIECE else at + PIECE]
        score, found = _best_pairs(a, b)
        total += score
        pairs.extend((at + n, at + m, inner) for n, m, inner in found)
    return total, sorted(pairs, key=lambda pair: pair[0])


def _same_leaf(a: tuple, b: tuple) -> bool:
    return a[1] is not None and a[1] == b[1] and a[0] == b[0] and not a[3] and not b[3]


def _best_pairs(left: tuple, right: tuple) -> tuple[int, list]:
    """The pairs in order with the highest score; an equal text outweighs equal tags."""
    rows, inside = [[0] * (len(right) + 1)], {}
    for n, (tag, text, _, children) in enumerate(left):
        above, row, best = rows[-1], [0], 0
        for m, other in enumerate(right):
            if above[m + 1] > best:
                best = above[m + 1]
            if tag == other[0]:
                score = above[m] + (8 if text is not None and text == other[1] else 1)
                if children and other[3]:
                    inside[n, m] = inner = aligned(children, other[3])
                    score += inner[0]
                if score > best:
                    best = score
            row.append(best)
        rows.append(row)
    pairs, n, m = [], len(left), len(right)
    while n and m:
        if rows[n][m] == rows[n - 1][m]:
            n -= 1
        elif rows[n][m] == rows[n][m - 1]:
            m -= 1
        else:
            n, m = n - 1, m - 1
            pairs.append((n, m, inside.get((n, m), (0, []))[1]))
    return rows[-1][-1], pairs[::-1]


def merged(a: tuple, b: tuple, pairs: list | None = None) -> tuple:
    """The wrapper of the pages of both.

    Different texts in one place cancel each other page by page, so a text of
    more than half the pages is always what is left, in whatever order they merge.
    """
    inner = {n: (m, found) for n, m, found in (aligned(a[3], b[3])[1] if pairs is None else pairs)}
    children, at = [], 0
    for n, child in enumerate(a[3]):
        if n in inner:
            m, found = inner[n]
            children.extend(b[3][at:m])
            at = m + 1
            child = merged(child, b[3][m], found)
            if not child[2] and not child[3]:
                continue
        children.append(child)
    text, same = max((a[1:3], b[1:3]), key=lambda x: x[1])
    same = a[2] + b[2] if a[1] == b[1] else same - min(a[2], b[2])
    return (a[0], text if same else None, same, (*children, *b[3][at:]))


def fixed(wrapper: tuple, common: frozenset[int]) -> tuple:
    """The wrapper with only the texts in ``common``, and the blocks around them."""
    tag, text, same, children = wrapper
    kept = tuple(child for part in children if (child := fixed(part, common))[2] or child[3])
    return (tag, text, same, kept) if text in common else (tag, None, 0, kept)


def texts_of(seen: tuple) -> set[int]:
    """Checksums of all texts in an outline."""
    found, stack = set(), [seen]
    while stack:
        _, text, _, children = stack.pop()
        stack.extend(children)
        if text is not None:
            found.add(text)
    return found


def template_nodes(root: Node, wrapper: tuple) -> set[int]:
    """Elements of a page whose own text is in the wrapper."""
    seen, dropped = outline(root), set()
    stack = [(root, seen, wrapper, aligned(seen[3], wrapper[3])[1])]
    while stack:
        node, mine, known, pairs = stack.pop()
        if mine[1] is not None and mine[1] == known[1]:
            dropped.update(map(id, own_parts(node)[1]))
        stack.extend((node.inner[n], mine[3][n], known[3][m], inner) for n, m, inner in pairs)
    return dropped


def main_text(page: str, wrapper: tuple | None) -> str:
    root = parse(page)
    found = articles(root) or [root]
    whole = blocks(found, set())
    if not wrapper or not (wrapper[2] or wrapper[3]):
        return "\n".join(whole)
    slots = blocks(found, template_nodes(root, wrapper))
    # Versions of one page: nothing tells its text from the template.
    told = sum(len(text) for text in slots if not DATED.match(text))
    return "\n".join(whole if 50 * told < sum(map(len, whole)) else slots)


def _frozen(value):
    return tuple(map(_frozen, value)) if isinstance(value, list) else value


def wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its ``wrapper`` (JSON) from all ``pages`` (host, html).

    Pages are dealt into parts by their content and merged in a fixed order, so
    the wrapper does not depend on how Spark cuts the table.
    """

    def outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, "html"):
            seen = [outline(parse(page or "")) for page in slab.column("html").to_pylist()]
            texts = pa.array([sorted(texts_of(tree)) for tree in seen], pa.list_(pa.int64()))
            trees = pa.array([json.dumps(tree, separators=(",", ":")) for tree in seen], pa.string())
            yield pa.record_batch([slab.column("host"), trees, texts], ["host", "wrapper", "texts"])

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for (host, part), group in groupby(rows, key=lambda row: row[:2]):
            whole = reduce(merged, (_frozen(json.loads(tree)) for _, _, tree in group))
            yield pa.record_batch([pa.array([host]), pa.array([part], pa.int64()), pa.array([json.dumps(whole)])], ["host", "part", "wrapper"])

    def prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column("wrapper").to_pylist(), batch.column("common").to_pylist(), strict=True)
            kept = [json.dumps(fixed(_frozen(json.loads(tree)), frozenset(common or ()))) for tree, common in found]
            yield pa.record_batch([batch.column("host"), pa.array(kept, pa.string())], ["host", "wrapper"])

    different = pages.select("host", "html").mapInArrow(outlines, "host string, wrapper string, texts array<long>").distinct()
    different = materialize(different, "page-outlines")
    whole = different.select("host", F.xxhash64("wrapper").alias("part"), "wrapper")
    for parts in PARTS:
        dealt = whole.withColumn("part", F.pmod("part", F.lit(parts).cast("long"))).repartition("host", "part")
        whole = dealt.sortWithinPartitions("host", "part", "wrapper").mapInArrow(fold, "host string, part long, wrapper string")

    # How many different pages hold a text is counted exactly, apart from the merging.
    sizes = different.groupBy("host").agg(F.count("*").alias("pages"))
    counts = different.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("held"))
    enough = (F.col("held") >= TEMPLATE_PAGES) & (F.col("held") >= TEMPLATE_SHARE * F.col("pages"))
    common = counts.where(F.col("held") >= TEMPLATE_PAGES).join(sizes, "host").where(enough)
    common = common.groupBy("host").agg(F.collect_list("text").alias("common"))
    return whole.join(common, "host", "left").select("host", "wrapper", "common").mapInArrow(prune, "host string, wrapper string")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (page_id, url, html)."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", host.alias("host"), "html")
    known = materialize(wrappers(hosted), "page-wrappers").withColumnRenamed("host", "of_host")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lru_cache(maxsize=1024)(lambda wrapper: _frozen(json.loads(wrapper)))
        for slab in slabs(batches, "html"):
            texts = [
                main_text(page or "", read(wrapper) if wrapper else None)
                for page, wrapper in zip(slab.column("html").to_pylist(), slab.column("wrapper").to_pylist(), strict=True)
            ]
            yield pa.record_batch([slab.column("page_id"), slab.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = hosted.join(known, F.col("host") == F.col("of_host"), "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    pages = extracted(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
