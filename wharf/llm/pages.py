"""Main text of web pages, by the template that pages of one host share.

A page is read as text blocks inside nested containers.  Containers and texts are
tokens; each has an occurrence vector, which tells how often it occurs in which
pages of the host.  Tokens with equal vectors form a class.  Classes that span
nearly all pages nest into the host's template: its containers and its constant
texts.  Containers of the template that hold nothing else are furniture; all others
are slots with varying text.  The article is all slots of a page, whole, without the
menus, adverts, forms and comments beside and inside them.  Where a page marks its
article, slots outside of it don't count; an article inside the page's main part goes
before that part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.urls import host_of
from wharf.session import materialize
from wharf.sources.tables import read_table

#: A template class spans at least so many pages, and this share of a host's pages.
LEAST_PAGES = 20
SHARE = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile("[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article aside body div footer form header main nav section".split())
#: Tags that never hold article text.
OUTSIDE = frozenset("nav footer aside form head button select menu dialog fieldset".split())
#: Text tags that no class or id rules out: their names often tell what the text is about.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr figure".split())
#: Words in a class, id or role that mark a container as no part of the article.
MARKS = frozenset("""
ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies copyright dialog disclaimer disqus footer login masthead menu modal nav navbar navigation
newsletter notice notices notification pager pagination popup promo promotion recommended related replies respond search
share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
""".split())
#: Words that may follow such a word and only tell its shape or place: "share-buttons", "sidebar-right".
SHAPES = frozenset("""
area articles bar block bottom box button buttons column container content form group icons inner items left links list
main outer overlay panel posts right section slot stories thread top unit wrap wrapper
""".split())
#: Beside one of these, such a word tells how a container looks, not what it is: "has-sidebar", "comments-open".
STATES = frozenset("has with no without is open opened closed enabled disabled layout".split())


class Block(NamedTuple):
    #: The innermost container around it; an article is one container with all that is in it.
    container: int
    #: Number of the article around it, or 0.
    article: int
    #: Whether it lies in the page's main part or an article.
    main: bool
    text: str
    #: How many containers around it are marked as no part of the article.
    ruled: int


class _Open(NamedTuple):
    """An open element, and what holds for the text in it."""

    tag: str
    container: int
    outside: bool
    article: int
    main: bool
    ruled: int


def _rules_out(name: str) -> bool:
    """Whether a name means furniture: "reader-comments" and "share-buttons" do, "share-price" doesn't."""
    words = _WORD.findall(name)
    if not STATES.isdisjoint(words):
        return False
    last = next((w for w in reversed(words) if w not in SHAPES), "")
    return last in MARKS


def _marks(attributes: str) -> tuple[str, bool, bool, str]:
    """Signature of a tag's attributes, whether they hide it, whether a name rules it out, and "article" or "main" if they mark one."""
    names, hidden, ruled, marked = [], False, False, ""
    for m in _ATTRIBUTE.finditer(attributes):
        name = m[1].lower()
        if name == "hidden":
            hidden = True
        elif name in ("class", "id", "role", "itemprop"):
            value = (m[2] or m[3] or m[4] or "").lower()
            if value in ("articlebody", "main"):
                marked = "main" if value == "main" else "article"
            for part in value.split():
                ruled |= _rules_out(part)
                names += _WORD.findall(part)
    return ".".join(names), hidden, ruled and not marked, marked


def _eligible(found: list[Block]) -> list[Block]:
    """The blocks outside of ruled-out containers, or else the article that such a container holds."""
    free = [b for b in found if not b.ruled]
    marked = [b for b in found if b.main]
    least = min((b.ruled for b in marked), default=0)
    held = [b for b in marked if b.ruled == least]
    return held if least and sum(len(b.text) for b in held) > sum(len(b.text) for b in free) else free


def read_page(html: str) -> tuple[list[Block], dict[int, int], set[int]]:
    """Text blocks of a page that may belong to an article, each container's parent, and the containers of body and main part.

    Character references are decoded and white space is made one space.  Names in
    attributes never rule out headings, paragraphs and the like, the whole page, its
    main part or an article that lies in no other one.  Blocks are in page order.
    Parents come before the containers in them; the page itself is container 0.
    """
    found: list[Block] = []
    parents, wide = {0: 0}, {0}
    open_ = [_Open("", 0, False, 0, False, 0)]
    # How many elements of each tag are open.
    depth: Counter[str] = Counter()
    articles = 0
    parts: list[str] = []

    def close() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            around = open_[-1]
            if text and not around.outside:
                found.append(Block(around.container, around.article, around.main, text, around.ruled))
            parts.clear()

    def leave() -> str:
        tag = open_.pop().tag
        depth[tag] -= 1
        return tag

    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE and not (m[4] and any(_marks(m[4])[1:3])) and not (m[2] and tag == open_[-1].tag) or tag == "br":
            continue
        close()
        if m[2]:
            if depth[tag]:
                while leave() != tag:
                    pass
        elif tag not in VOID:
            if open_[-1].tag == "p" or tag == open_[-1].tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                leave()
            _, container, outside, article, main, ruled = open_[-1]
            names, out, named, marked = _marks(m[4]) if m[4] else ("", False, False, "")
            if named and tag not in TEXTS and tag not in ("html", "body", "main") and (tag != "article" or depth["article"]):
                ruled += 1
            out |= tag in OUTSIDE or tag == "header" and not main
            if tag in SECTIONS and not article:
                inner = _digest(f"{container}/{tag}.{names}")
                parents.setdefault(inner, container)
                container = inner
                if tag in ("body", "main") or marked == "main":
                    wide.add(inner)
            if not article and (tag == "article" or marked == "article"):
                article = articles = articles + 1
            open_.append(_Open(tag, container, outside or out, article, main or bool(article or marked) or tag == "main", ruled))
            depth[tag] += 1
    parts.append(html[at:])
    close()
    return _eligible(found), parents, wide


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct tokens: its containers (text 0) and its texts, by digest, and whether they have letters."""
    for batch in batches:
        rows = []
        for host, page, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            blocks, *_ = read_page(html.as_py() or "")
            times = Counter((b.container, _digest(b.text), any(map(str.isalpha, b.text))) for b in blocks)
            times.update({(b.container, 0, False) for b in blocks})
            rows += [(host, page, *token, n) for token, n in times.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["host", "page", "container", "text", "letters", "times"])


def templates(pages: DataFrame) -> DataFrame:
    """Each ``host``'s ``furniture``: containers of its template without a slot for text.

    A token belongs to the template when its class spans nearly all pages and holds
    other tokens too, such as the containers around it.  So a host has hardly more
    furniture than one of its pages has containers.  Varying numbers, such as
    counters, make no slot.
    """
    tokens = pages.select("host", "page", "html").mapInArrow(
        _tokens, "host string, page bigint, container bigint, text bigint, letters boolean, times bigint")
    # The hashes of a token's pages add up to its occurrence vector's, before the shuffle.
    vectors = materialize(tokens.groupBy("host", "container", "text", "letters").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages")), "tokens")
    totals = pages.groupBy("host").agg(F.count("*").alias("all"))
    key = ["host", "vector", "pages"]
    classes = (vectors.where(F.col("pages") >= LEAST_PAGES).groupBy(key).agg(F.count("*").alias("members"))
               .join(totals, "host").where((F.col("members") > 1) & (F.col("pages") >= SHARE * F.col("all"))).select(key))
    slots = vectors.where("letters").join(classes, key, "left_anti").select("host", "container").distinct()
    return (vectors.where("text = 0").join(classes, key, "left_semi").join(slots, ["host", "container"], "left_anti")
            .groupBy("host").agg(F.collect_list("container").alias("furniture")))


def _marked(blocks: list[Block], parents: dict[int, int]) -> list[Block]:
    """The page's longest article and those beside it, or else its main part, or else all blocks.

    Articles in another container than the longest one, such as a list of other
    stories, are none of it.
    """
    sizes: Counter[int] = Counter()
    for b in blocks:
        sizes[b.article] += len(b.text)
    del sizes[0]
    if sizes:
        longest = max(sizes, key=lambda a: (sizes[a], -a))
        place = next(parents[b.container] for b in blocks if b.article == longest)
        return [b for b in blocks if b.article and parents[b.container] == place]
    return [b for b in blocks if b.main] or blocks


def article_of(html: str, furniture: set[int]) -> str:
    """The text of the page's slots and of all that lies inside them; of all its blocks if it has no slot."""
    blocks, parents, wide = read_page(html)
    blocks = _marked(blocks, parents)
    slots = {b.container for b in blocks} - furniture
    inside: dict[int, bool] = {}
    for container, parent in parents.items():
        # Text that lies loose in the page's body or main part doesn't make all of it one slot.
        inside[container] = container in slots and container not in wide or inside.get(parent, False)
    return "\n".join(b.text for b in blocks if not slots or b.container in slots or inside[b.container])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_of(html.as_py() or "", set(furniture.as_py() or ())) for html, furniture in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The article text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined by line ends.  Null and empty pages, and pages without an
    article, have an empty text.  Pages without a host share one template.
    Repeated rows and rows without an id are read like any other.
    """
    named = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.xxhash64("page_id", "url").alias("page"), F.col("html").cast("string").alias("html"))
    template = materialize(templates(named), "templates")
    return named.join(template, "host", "left").select("page_id", "url", "html", "furniture").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_texts(read_table(spark, sf_dir, "pages"))
