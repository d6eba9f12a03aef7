"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of styles: a node is a path of
elements with their classes, and it remembers which texts it had on which pages.
A node whose texts are the same all over the site has an importance near zero,
one whose texts differ from page to page has one near one; the measure is the
entropy of each text's spread over the pages.  What a node of low importance says
itself is taken out of every page; the nodes below it are judged by their own texts.
Branches are taken out whole if their element or class names a part that is
no content, such as a menu or an advert.  The tree also judges the nodes inside what a
page declares to be its article, but there a text only counts as repeated if it stands
in different articles: copies of an article, near ones included, are content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read, settle
from strata.llm.words import hash_words, mix, slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"\s+")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noembed", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements that end an open paragraph.
ENDS_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
OTHER = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu", "svg", "object"}
#: Words of classes, ids and roles that name parts without content.
PARTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "reply", "share", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Words that go with them in names such as ``site-footer`` and ``comments-area``.
OWNERS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "inner", "item", "items", "left",
    "link", "links", "list", "main", "page", "post", "posts", "right", "section", "signup", "site", "slot", "thread", "top", "unit",
    "user", "wrap", "wrapper",
}
#: Elements that hold the content itself; their classes speak of the whole page, as in ``no-sidebar``.
WHOLE = {"html", "body", "main", "article"}
IMPORTANCE = 0.2
#: Pages that a node needs to be judged, and those that one inside articles needs.
PAGES, ARTICLES = 4, 10
#: Share of a text's pages that must have articles of their own for it to be a repeated part of articles.
DIFFERENT = 0.8
#: What a page breaks off in: the beginning of a tag.
CUT_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")
DEEP = 400


def _names_part(name: str) -> bool:
    """Whether a whole class name is that of a part: ``user-comments`` is, ``has-sidebar`` is not."""
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    return bool(words & PARTS) and words <= PARTS | OWNERS


def blocks(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """``(path, declared article, declared other part, text)`` of each block of a page."""
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    held: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, bool, bool, str]]:
        text = SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            _, path, main, other = stack[-1]
            yield path, main, other, text

    while match := TAG.search(page, at):
        held.append(page[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            yield from flush()
        elif name == "br":
            held.append(" ")
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth and name not in INLINE:
                del stack[depth:]
            elif depth and all(entry[0] in INLINE for entry in stack[depth:]):
                yield from flush() if stack[-1][3] != stack[depth - 1][3] else ()
                del stack[depth:]
            continue
        if name in VOID or attributes.endswith("/") and name in ("svg", "path"):
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in ENDS_P and (open_p := next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in INLINE), 0)):
            if stack[open_p][0] == "p":
                del stack[open_p:]
        _, path, main, other = stack[-1]
        names = [n for found in NAMES.findall(attributes) for n in "".join(found).lower().split()]
        named = name not in WHOLE or name == "article" and main
        apart = name in OTHER or name == "header" and not main or named and any(map(_names_part, names))
        if apart and not other:
            yield from flush()
        if name not in INLINE or apart:
            words = {w for n in names for w in re.split(r"[^a-z]+", n) if w}
            label = ".".join([name, *sorted(words)])
            # A long path goes on from its digest, so that deep nodes stay apart.
            path = f"{path if len(path) < DEEP else blake2b(path.encode('utf-8', 'replace'), digest_size=16).hexdigest()}/{label}"
        stack.append((name, path, main or name in ("article", "main") and not apart, other or apart))
    held.append(CUT_TAG.sub("", page[at:]))
    yield from flush()


def _article_marks(articles: list[str]) -> np.ndarray:
    """A number for each article that near copies mostly share, and different articles don't: the
    smallest hash of three words in a row.  All articles of one or two words have the same."""
    words = hash_words(pa.array(articles, pa.string()))
    threes = np.full(len(words.hashes), (1 << 64) - 1, dtype=np.uint64)
    if not len(threes):
        return threes.view(np.int64)
    first, second, third = words.hashes[:-2], words.hashes[1:-1], words.hashes[2:]
    threes[: len(third)] = mix(first[: len(third)] + second[: len(third)] * np.uint64(3) + third * np.uint64(5))
    ends = words.bounds[1:]
    threes[ends - 1] = threes[np.maximum(ends - 2, words.bounds[:-1])] = (1 << 64) - 1
    return np.minimum.reduceat(threes, words.bounds[:-1]).view(np.int64)


def _host():
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def low_nodes(pages: DataFrame) -> DataFrame:
    """``host`` and ``paths``: the nodes whose own texts recur all over the host.

    With a text on c of a node's m pages, spread evenly, its entropy is
    log(c) / log(m); importance is one less the mean over the node's texts,
    and needs a few pages to mean anything.  Pages with all the same texts count
    once, and so do all pages of a text that stands in copies of few articles:
    copies of an article do not make it a part of the site's style."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            articles: list[str] = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                texts: dict[tuple[str, bool], int] = {}
                article = []
                whole = blake2b(digest_size=8)
                for path, main, other, text in blocks(page or ""):
                    coded = text.encode("utf-8", "replace")
                    whole.update(coded + b"\n")
                    if not other:
                        texts[path, main] = crc32(coded, texts.get((path, main), 0))
                        if main:
                            article.append(text)
                copy = int.from_bytes(whole.digest(), "little", signed=True)
                rows.extend((host, path, text, copy, len(articles) if main else None) for (path, main), text in texts.items())
                if article:
                    articles.append(" ".join(article))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            *others, number = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            marks = pa.array(_article_marks(articles)).take(number)
            yield pa.RecordBatch.from_arrays([*others, marks], ["host", "path", "text", "page", "article"])

    texts = pages.select(_host().alias("host"), "html").mapInArrow(run, "host string, path string, text long, page long, article long").distinct()
    by_article = texts.groupBy("host", "path", "text", "article").agg(F.count("*").alias("n"))
    spread = by_article.groupBy("host", "path", "text").agg(F.sum("n").alias("n"), F.count("article").alias("articles"))
    copied = (F.col("articles") > 0) & (F.col("articles") < DIFFERENT * F.col("n"))
    spread = spread.withColumn("n", F.when(copied, 1).otherwise(F.col("n")))
    nodes = spread.groupBy("host", "path").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"), F.max("articles").alias("articles")
    )
    enough = F.col("pages") >= F.when(F.col("articles") > 0, ARTICLES).otherwise(PAGES)
    low = nodes.where(enough & (1 - F.col("same") / F.col("pages") / F.log("pages") < IMPORTANCE))
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page.

    Blocks are joined by one line end in page order; white space within a block
    becomes one space.  If a page declares an article, only that is its text.  A
    NULL or empty page, or one without content, has an empty text; pages without
    a url form a site of their own.  Repeated rows are returned each."""
    pages = pages.select("page_id", "url", "html")
    low = settle(low_nodes(pages), "nodes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for page, paths in zip(batch["html"].to_pylist(), batch["paths"].to_pylist(), strict=True):
                dropped = set(paths or ())
                found = [(main, text) for path, main, other, text in blocks(page or "")
                         if not other and path not in dropped]
                declared = any(main for main, _ in found)
                texts.append("\n".join(text for main, text in found if main or not declared))
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    joined = pages.withColumn("host", _host()).join(low, "host", "left").select("page_id", "url", "html", "paths")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read(spark, folder, "pages"))
