"""Main text of web pages: what a site repeats on many pages is its template, not the article."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.sources.sinks import materialize

#: A subtree on at least this many pages of a host belongs to the site's template.
MIN_PAGES = 5

#: Elements whose subtrees are hashed and can be deleted.
CONTAINERS = frozenset("div section nav header footer aside form ul ol dl table figure details menu dialog".split())
#: Elements that never hold article text.
NEVER = frozenset("head script style nav footer aside form button select textarea noscript template iframe svg menu dialog".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that end a line of text.
BLOCKS = CONTAINERS | NEVER | ARTICLE | frozenset(
    "html body p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote address hr figcaption summary".split())
#: Words in a class, id or role that mark furniture of the page.
FURNITURE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget".split())
#: Words that may stand beside those in one name, as in ``comment-list``.
BESIDE = frozenset("area bar block bottom box container inner item left list main outer page panel right section site top wrap wrapper".split())
#: Elements that no name marks as furniture.
CONTENT = ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never shown.
HIDDEN = frozenset("head script style noscript template iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
OPEN_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")


def names_furniture(marks: str) -> bool:
    """Whether a class, id or role is the name of page furniture: ``sidebar`` and ``ad-box`` are, ``has-sidebar`` isn't."""
    parts = (set(re.split("[-_]+", name)) for name in marks.lower().split())
    return any(not FURNITURE.isdisjoint(words) and words <= FURNITURE | BESIDE for words in parts)


class Node:
    """A noted element: where it hangs, whether it is furniture, and a hash and the length of the text it holds."""

    def __init__(self, tag: str, parent: int, drop: bool, marks: str) -> None:
        self.tag, self.parent, self.drop = tag, parent, drop
        self.hash, self.chars = xxhash.xxh64(f"{tag} {marks}"), 0


class PageReader(HTMLParser):
    """Splits a page into blocks of text and notes the elements they lie in.

    ``nodes`` are in page order, the page itself first; ``blocks`` has each
    text with the index of its innermost node. An element's hash and length go
    to the one around it when it closes, so deep nesting costs no more.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", 0, False, "")]
        self.blocks: list[tuple[str, int]] = []
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.line: list[str] = []

    def read(self, html: str) -> PageReader:
        last = html.rfind("<")
        if last >= 0 and OPEN_TAG.match(html, last):
            html = html[:last]  # a tag that the end of the page cuts off
        self.feed(html)
        self.close()
        self.end_line()
        self.leave(1)
        return self

    def end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            node = self.nodes[self.open[-1]]
            self.blocks.append((text, self.open[-1]))
            node.hash.update(text.encode("utf-8", "surrogatepass") + b"\n")
            node.chars += len(text)

    def leave(self, depth: int) -> None:
        """Close all elements from the ``depth``-th open one on."""
        while len(self.open) > depth:
            node = self.nodes[self.open.pop()]
            self.open_tags[node.tag] -= 1
            if node.tag not in HIDDEN and node.chars:
                around = self.nodes[node.parent]
                around.hash.update(node.hash.digest())
                around.chars += node.chars

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.line.append(" ")
        if tag not in BLOCKS:
            return
        self.end_line()
        if self.nodes[self.open[-1]].tag == "p":
            self.leave(len(self.open) - 1)  # a paragraph ends where the next block begins
        if tag in VOID:
            return
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        drop = tag in NEVER or (tag == "header" and not any(self.open_tags[name] for name in ARTICLE)) or (
            tag not in CONTENT and names_furniture(marks))
        if drop or tag in CONTAINERS or tag in ARTICLE:
            self.nodes.append(Node(tag, self.open[-1], drop, marks))
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.open_tags[tag]:
            depth = len(self.open) - 1
            while self.nodes[self.open[depth]].tag != tag:
                depth -= 1
            self.leave(depth)

    def handle_data(self, data: str) -> None:
        self.line.append(data)


def subtree_hashes(html: str | None) -> list[int]:
    """Hash of the page's whole text, then those of its deletable subtrees that hold text.

    An article, and whatever holds over half of the page's text, is content
    even where many pages repeat it.
    """
    page = PageReader().read(html or "")
    whole = page.nodes[0]
    found = {node.hash.intdigest() - (1 << 63) for node in page.nodes if node.tag in CONTAINERS and 0 < node.chars <= whole.chars / 2}
    return [whole.hash.intdigest() - (1 << 63), *sorted(found)]


def main_text(html: str | None, template: set[int]) -> str:
    """The article's blocks, one a line, without furniture and the subtrees in ``template``.

    A form, or an element with a furniture name, that holds over half of the
    page's text is taken for a frame around the article and stays.
    """
    page = PageReader().read(html or "")
    half = page.nodes[0].chars / 2
    gone, in_article = [False], [False]
    for node in page.nodes[1:]:
        most = node.chars > half
        furniture = node.drop and not (most and node.tag not in NEVER - {"form"})
        repeated = node.tag in CONTAINERS and not most and node.hash.intdigest() - (1 << 63) in template
        gone.append(gone[node.parent] or furniture or repeated)
        in_article.append(in_article[node.parent] or node.tag in ARTICLE)
    kept = [(text, in_article[node]) for text, node in page.blocks if not gone[node]]
    only_article = any(inside for _, inside in kept)
    return "\n".join(text for text, inside in kept if inside or not only_article)


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, key: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """``key``, ``url`` and text of every page.

    Element subtrees are hashed with their text and counted per host; those on
    ``min_pages`` different pages or more are deleted (copies of one page, say
    under several addresses, count once), as are scripts, menus, forms and
    other furniture that a page has alone. Character references are decoded,
    white space within a block becomes one space, blocks are joined by line
    breaks, and nothing else is dropped. Null, empty and broken pages give what
    text they have, else an empty text. Pages with a null or odd URL share a
    host; rows of equal ``key`` share their templates; other columns are ignored.
    """
    kind = pages.schema[key].dataType.simpleString()

    def hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subtree_hashes(body.as_py()) for body in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([one[0] for one in found], pa.int64()),
                 pa.array([one[1:] for one in found], pa.list_(pa.int64()))], names=["key", "host", "page", "hashes"])

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(body.as_py(), set(gone.as_py() or ())) for body, gone in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    hashed = materialize(
        pages.select(F.col(key).alias("key"), host.alias("host"), html)
        .mapInArrow(hash_pages, f"key {kind}, host string, page long, hashes array<long>")
        .select("key", "host", "page", F.explode("hashes").alias("hash")), "page-subtrees")
    template = hashed.groupBy("host", "hash").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= min_pages)
    # A page's own subtrees only, so the list is bounded by the page.
    gone = (hashed.join(template, ["host", "hash"]).groupBy(F.col("key").alias("gone_key"))
            .agg(F.collect_set("hash").alias("gone")))
    whole = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    return (
        whole.join(gone, F.col("key") == F.col("gone_key"), "left").select("key", "url", "html", "gone")
        .mapInArrow(read_pages, f"key {kind}, url string, text string")
        .select(F.col("key").alias(key), F.col("url").alias(url), "text")
    )
