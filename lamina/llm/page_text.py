"""Extract the main text of web pages, without the templates of their sites.

Each page is parsed once. Blocks of text inside the article are kept, without the
parts that HTML or their class names mark as navigation, notices and the like. A
class name or a form never hides an article, nor an element that holds one, except
that comments below an article may be articles themselves and are left out.
What a site does not mark is found by counting: every remaining container is hashed
when it closes, from its own text and the hashes of the containers in it, and
subtrees that recur in many different texts of a host, and in a fair share of them,
are deleted. Copies of a page count once, so that they do not turn their own text
into a template. Time and memory grow with the length of a page, however deep its
elements are nested.

Paragraphs and headings are never templates on their own, as articles may share
them. Defined results: null or empty html gives an empty text. A page without an
article or main element is treated as a whole; if all its text lies in forms or
marked parts, the outermost of them are kept. Rows that repeat a ``page_id`` each
get their text. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared_tables import written

#: A subtree in this many different texts of a host, and in this share of them, is part of its template.
TEMPLATE_TEXTS, TEMPLATE_SHARE = 10, 0.2
#: Elements that never hold main text.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
#: Words in a class, id or role that mark such parts too, unless they hold an article. Forms count as marked.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
COMMENTS = frozenset(("comment", "comments"))
MAIN = frozenset(("article", "main"))
#: Elements whose recurring subtrees count as template.
CONTAINERS = frozenset("div section ul ol dl table header figure details blockquote nav footer aside form".split())
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | MAIN | frozenset("html body p h1 h2 h3 h4 h5 h6 li dt dd tr td th br hr pre address figcaption summary caption".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = BLOCKS - {"br"}


class _Page(HTMLParser):
    """Collects ``blocks``, pieces of text and whether they lie in a main element, and ``trees``, hashed containers with the blocks they span.

    Marked elements are known by their number in page order; each piece of text has that of the innermost one around it, or 0.
    """

    def __init__(self, skipped: frozenset[str], marks: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.skipped, self.marks = skipped, marks
        self.open: list[tuple[str, tuple]] = []  # Each with the state to return to at its end.
        self.names: Counter[str] = Counter()  # Of open elements.
        self.blocks: list[tuple[list[tuple[str, int]], bool]] = []
        self.trees: list[tuple[int, int, int]] = []
        self.text: list[tuple[str, int]] = []
        self.skipping = self.main = False
        self.content: list[str] = []  # What the innermost container or marked element holds so far.
        self.marked = 0
        self.outer = [0]  # The marked element around each marked element,
        self.discussion = [0]  # and the innermost one for comments, itself included.
        self.holders = {0}  # Marked elements that hold a main element.
        self.article_seen = False

    def end_block(self):
        if self.text:
            if any(not data.isspace() for data, _ in self.text):
                self.blocks.append((self.text, self.main))
            self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        if not self.skipping:
            self.content.append(f"<{tag}>")
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH and any(name == "p" for name, _ in self.open[-8:]):
            self.end_element("p")
        self.open.append((tag, (self.skipping, self.main, self.content, self.marked, len(self.blocks))))
        self.names[tag] += 1
        words = re.findall(r"[a-z]+", " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()) if attrs else ()
        self.skipping |= tag in self.skipped or tag == "header" and not self.main
        marked = False
        if tag in MAIN:
            # A comment is marked itself and lies in a part for comments that holds no earlier article.
            comment = tag == "article" and self.article_seen and not COMMENTS.isdisjoint(words)
            self.skipping |= comment and self.discussion[self.marked] not in self.holders
            if not self.skipping:
                self.main = True
                self.article_seen |= tag == "article"
                holder = self.marked
                while holder not in self.holders:
                    self.holders.add(holder)
                    holder = self.outer[holder]
        elif self.marks and tag == "form" or tag not in ("html", "body") and not self.marks.isdisjoint(words):
            marked = True
            self.outer.append(self.marked)
            self.discussion.append(self.discussion[self.marked] if COMMENTS.isdisjoint(words) else len(self.outer) - 1)
            self.marked = len(self.outer) - 1
        if marked or tag in CONTAINERS and not self.skipping:
            self.content = [f"<{tag}>"]

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag not in VOID:
            self.end_element(tag)

    def end_element(self, tag):
        """Close the innermost ``tag`` and all elements left open inside it."""
        if self.names[tag]:
            while self.end_innermost() != tag:
                pass

    def end_innermost(self) -> str:
        tag, (skipping, main, content, marked, first) = self.open.pop()
        self.names[tag] -= 1
        if content is not self.content:
            tree = xxhash.xxh3_64_intdigest("".join(self.content))
            if tag in CONTAINERS and first < len(self.blocks):
                self.trees.append((tree - (1 << 63), first, len(self.blocks)))
            # Marked parts may change from page to page, so they do not count as content of what is around them.
            if self.marked == marked or self.marked in self.holders:
                content.append(f"<{tree}>")
        self.skipping, self.main, self.content, self.marked = skipping, main, content, marked
        return tag

    def handle_data(self, data):
        if not self.skipping:
            self.text.append((data, self.marked))
            self.content.append(data)

    def end_page(self):
        self.close()
        self.end_block()
        while self.open:
            self.end_innermost()


def page_blocks(html: str, skipped: frozenset[str] = SKIPPED, marks: frozenset[str] = MARKS) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The blocks of main text of a page, and the hash of each container with its first block and the one after its last."""
    page = _Page(skipped, marks)
    page.feed(html)
    page.end_page()
    depth = [0]
    for k in range(1, len(page.outer)):
        depth.append(depth[page.outer[k]] + (k not in page.holders))
    any_main = any(main for _, main in page.blocks)
    chosen = [pieces if main or not any_main else [] for pieces, main in page.blocks]
    least = min((depth[marked] for pieces in chosen for data, marked in pieces if not data.isspace()), default=0)
    texts = [" ".join("".join(data for data, marked in pieces if depth[marked] == least).split()) for pieces in chosen]
    place = [0, *accumulate(int(bool(text)) for text in texts)]
    trees = [(tree, place[first], place[last]) for tree, first, last in page.trees if place[first] < place[last]]
    return [text for text in texts if text], trees


TREES = pa.list_(pa.struct([("tree", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
PARSED = "page_id long, url string, words long, blocks array<string>, trees array<struct<tree long, first int, last int>>"


def _parse(skipped: frozenset[str], marks: frozenset[str]):
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                pages = [page_blocks(h or "", skipped, marks) for h in part.column("html").to_pylist()]
                words = [xxhash.xxh3_64_intdigest(" ".join(blocks)) - (1 << 63) for blocks, _ in pages]
                trees = [[dict(zip(("tree", "first", "last"), t, strict=True)) for t in trees] for _, trees in pages]
                yield pa.record_batch(
                    [part.column("page_id"), part.column("url"), pa.array(words, pa.int64()), pa.array([b for b, _ in pages], pa.list_(pa.string())), pa.array(trees, TREES)],
                    names=["page_id", "url", "words", "blocks", "trees"],
                )

    return run


def extract_text(
    pages: DataFrame, template_texts: int = TEMPLATE_TEXTS, template_share: float = TEMPLATE_SHARE,
    skipped: frozenset[str] = SKIPPED, marks: frozenset[str] = MARKS,
) -> DataFrame:
    """``page_id, url, text``: the blocks of main text of each page, joined by spaces.

    Without ``marks``, counting alone decides on all elements that are not ``skipped``.
    """
    parsed = written(
        pages.select("page_id", "url", "html").mapInArrow(_parse(skipped, marks), PARSED),
        "page_blocks",
    )
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit(""))
    trees = F.array_distinct("trees.tree")
    seen = written(parsed.select("page_id", host.alias("host"), "words", F.explode(trees).alias("tree")).distinct(), "page_subtrees")
    texts = parsed.select(host.alias("host"), "words").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= template_texts)
    holding = seen.select("host", "tree", "words").distinct().groupBy("host", "tree").count().where(F.col("count") >= template_texts)
    template = holding.join(texts, "host").where(F.col("count") >= template_share * F.col("texts")).select("host", "tree")
    recurring = seen.join(template, ["host", "tree"]).groupBy(F.col("page_id").alias("id")).agg(F.collect_set("tree").alias("template"))
    # Most pages have no containers in their main part: those need no look-up.
    plain = parsed.where(F.size(trees) == 0).select("page_id", "url", "blocks")
    deleted = F.filter("trees", lambda t: F.array_contains("template", t["tree"]))
    nested = parsed.where(F.size(trees) > 0).join(recurring, F.col("page_id").eqNullSafe(F.col("id")), "left").withColumn("deleted", deleted).select(
        "page_id", "url", F.when(F.col("template").isNull(), F.col("blocks")).otherwise(
            F.filter("blocks", lambda _, k: ~F.exists("deleted", lambda t: (t["first"] <= k) & (k < t["last"])))).alias("blocks"),
    )
    return plain.union(nested).select("page_id", "url", F.array_join("blocks", " ").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
