"""The main text of web pages, from where each host usually keeps it.

Pages of a host share their layout. So every page first names the container that looks
most like an article to it: much text, few links. Containers are known by their path of tags and
classes without digits, so ``div.post-17`` and ``div.post-18`` are the same. The paths with
the most votes of a host then decide where the text of all its pages is taken from, also on
pages whose article is shorter than what surrounds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtrail.llm.storage import stored
from medtrail.session import python_workers_import

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a block of text of their own; all others run on in the line.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
                   "table tbody tfoot thead tr ul".split())
CONTAINERS = frozenset("article body div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never belong to an article.
OUTSIDE = frozenset("aside button dialog embed footer form head iframe menu nav noscript object script select style svg template "
                    "textarea title canvas audio video".split())
# Words in a class, id or role that tell the same of any element.
OUTSIDE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead comment comments commentlist disqus discussion replies respond cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login share sharing social related recommended "
    "recommendations widget toolbar pagination pager copyright complementary contentinfo search".split())
HEADER_WORDS = frozenset(("header", "banner"))
# ``no-sidebar`` and ``with-comments`` describe a page, not a sidebar or a comment.
ABOUT = frozenset("has no with without".split())
# An open element of the first kind ends where one of the second kind starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body", "div", "p", "article", "main", "header", "nav", "section"}}
ARTICLE_WORDS = frozenset("article content entry main post story text".split())
TELLING = frozenset(("class", "id", "role", "hidden", "style"))
# Start tags inside these elements end nothing outside of them.
CLOSED = frozenset("article body div dl main ol section table ul".split())
# What a container earns for text in an inner container, so that the innermost that has nearly all of it wins.
INHERITED = 0.8


def _words(attributes: dict[str, str | None]) -> set[str]:
    """The words of an element's class, id and role, leaving out values such as ``no-sidebar``."""
    out: set[str] = set()
    for value in " ".join(attributes.get(name) or "" for name in ("class", "id", "role")).split():
        parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)
        lower = {part.lower() for part in parts}
        if not lower & ABOUT:
            out |= lower
    return out


def _label(tag: str, attributes: dict[str, str | None]) -> str:
    """Tag and classes without digits."""
    classes = (re.sub(r"[\d_-]*\d[\d_-]*", "", c) for c in (attributes.get("class") or "").split())
    return ".".join([tag, *(c for c in classes if c)])


@lru_cache(maxsize=4096)
def _kind(tag: str, attrs: tuple[tuple[str, str | None], ...]) -> tuple[str, bool, bool, float]:
    """Label, whether it stands outside any article, whether it is a header, and the bonus as a container."""
    attributes = dict(attrs)
    words, framed = _words(attributes), tag in ("html", "body", "main")
    hidden = "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "")
    outside = tag in OUTSIDE or hidden or bool(words & OUTSIDE_WORDS and not framed)
    header = not framed and (tag == "header" or bool(words & HEADER_WORDS))
    return _label(tag, attributes), outside, header, 2.0 if tag in ("article", "main") else 1.5 if words & ARTICLE_WORDS else 1.0


class _Element:
    __slots__ = ("tag", "parent", "label", "path", "outside", "header", "link", "own", "score", "bonus", "container", "open_end", "heading")

    def __init__(self, tag: str, parent: _Element | None, attrs: list[tuple[str, str | None]]):
        self.tag, self.parent = tag, parent
        self.label, self.outside, self.header, self.bonus = _kind(tag, tuple(a for a in attrs if a[0] in TELLING))
        self.link, self.heading = tag == "a", tag in HEADINGS
        above = 0
        if parent:
            above = parent.path
            self.outside, self.header = self.outside or parent.outside, self.header or parent.header
            self.link, self.heading = self.link or parent.link, self.heading or parent.heading
        self.path = xxhash.xxh64_intdigest(self.label, above)
        self.own = self.score = 0.0
        self.container = self if tag in CONTAINERS or not parent else parent.container
        # The nearest element that a start tag may end without an end tag.
        self.open_end = self if tag in ENDED_BY else parent.open_end if parent and tag not in CLOSED else None

    def names(self) -> str:
        labels, at = [], self
        while at:
            labels.append(at.label)
            at = at.parent
        return ">".join(reversed(labels))


def path_key(path: str) -> int:
    """The number by which the elements of a page know a written path."""
    key = 0
    for label in path.split(">"):
        key = xxhash.xxh64_intdigest(label, key)
    return key


def _whole(html: str) -> str:
    """The page without a comment or tag that its end cuts off."""
    for start, end in (("<!--", "-->"), ("<", ">")):
        at = html.rfind(start)
        if at >= 0 and html.find(end, at) < 0 and html.find("</", at + 1) < 0 and re.match("<[A-Za-z/!?]", html[at:at + 2]):
            html = html[:at]
    return html


class Page(HTMLParser):
    """Blocks of text of a page, each with the element it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None, [])
        self.elements = [self.root]
        self.blocks: list[tuple[_Element, str]] = []
        self.line: list[str] = []
        self.linked = 0
        self.holder: _Element | None = None
        self.feed(_whole(html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            self.blocks.append((self.holder, text))
            self.holder.container.own += 0 if self.holder.header else max(len(text) - 2 * self.linked, 0)
        self.line, self.linked, self.holder = [], 0, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self.line.append(" ")
        if tag in VOID or tag == "html":
            return
        ending = self.at.open_end
        while ending:
            if tag in ENDED_BY[ending.tag]:
                self.at = ending.parent
            ending = ending.parent.open_end
        self.at = _Element(tag, self.at, attrs)
        self.elements.append(self.at)

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash of <div/>

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        at = self.at
        while at.parent and at.tag != tag:
            if at.tag in CONTAINERS and tag not in CONTAINERS and tag not in BLOCKS:
                return  # a stray </b> does not end the block around it
            at = at.parent
        if at.parent:
            self.at = at.parent

    def handle_data(self, data: str) -> None:
        at = self.at
        if at.outside or at.header and not at.heading:
            return
        if self.holder is None:
            if not data.strip():
                return
            self.holder = at
        self.line.append(data)
        if at.link:
            self.linked += len(data)

    def best(self) -> _Element | None:
        """The container that looks most like the article, the first of equals. None without text."""
        for element in reversed(self.elements):  # children come after their parents
            if element.tag in CONTAINERS:
                element.score += element.own
            if element.parent:
                element.parent.score += element.score * (INHERITED if element.tag in CONTAINERS else 1.0)
        found = [e for e in self.elements if e.tag in CONTAINERS and e.score > 0]
        return max(found, key=lambda e: e.score * e.bonus, default=None)

    def text(self, path: int) -> str | None:
        """The blocks inside the elements of a path, one a line. None where the page lacks it.

        Of a header inside the article its headings stay; the header of a whole page goes.
        """
        inside, present = {id(None): False}, False
        for element in self.elements:
            here = element.path == path
            present = present or here
            inside[id(element)] = here or inside[id(element.parent)]
        whole = all(element.tag in ("html", "body") for element in self.elements if element.path == path)
        return "\n".join(text for element, text in self.blocks
                         if inside[id(element)] and not (whole and element.header)) if present else None


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [Page(html or "").best() for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([e and e.names() for e in best], pa.string())],
                                         names=["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, paths in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            page = Page(html or "")
            found = (page.text(path_key(path)) for path in paths or ())
            text = next((t for t in found if t), None)
            if text is None:
                own = page.best()
                text = page.text(own.path) if own else "\n".join(t for _, t in page.blocks)
            texts.append(text)
        kept = [i for i in range(batch.num_columns) if i not in (1, 2)]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(texts, pa.string())],
                                         names=[*(batch.schema.names[i] for i in kept), "text"])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port. Empty for null or text that is no URL."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_share: float = 0.02) -> DataFrame:
    """``host`` and ``paths``, the containers that hold its articles, most voted first.

    A path needs ``least_share`` of its host's votes, so a host with many layouts has several
    paths, and none has more than ``1 / least_share``. Votes are counted before they are
    shuffled: a host with most of the pages costs no more than others.
    """
    python_workers_import(pages.sparkSession)
    named = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    votes = named.mapInArrow(_vote, "host string, path string").where("path IS NOT NULL").groupBy("host", "path").count()
    votes = votes.withColumn("all", F.sum("count").over(Window.partitionBy("host")))
    return (votes.where(F.col("count") >= least_share * F.col("all")).groupBy("host")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("rank"), "path"))).alias("ranked"))
            .select("host", F.col("ranked.path").alias("paths")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      salts: int = 16) -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page: its article, one block a line.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments, by
    tag, class, id or role. White space inside a block counts as one space. A page that has
    none of its host's paths gives the text of the container that it voted for. A null or empty page, or one
    without text, gives an empty text. Pages without a readable URL count as one host. Repeated rows and
    null ids stay, and other columns are not read. ``salts`` spreads the pages of one host over
    so many keys when the table of paths is too large to be broadcast.
    """
    paths = stored(host_paths(pages, url_col, html_col), "paths")
    salted = paths.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).cast("string").alias("_html"),
                        host_of(F.col(url_col)).alias("host"), F.pmod(F.xxhash64(id_col, url_col), F.lit(salts)).cast("int").alias("_salt"))
    placed = rows.join(salted, ["host", "_salt"], "left").select(id_col, "_html", "paths", url_col)
    schema = T.StructType([placed.schema[0], placed.schema[3], T.StructField("text", T.StringType())])
    return placed.mapInArrow(_extract, schema)
