"""Main text of web pages, without the template of their site.

Each page is parsed once into text blocks. Every element that groups others is
hashed with its whole subtree, the hashes are counted per host in Spark, and
subtrees that recur within many different texts of the host are deleted. There
are two hashes: of a subtree's text, and of its shape alone, as menus, adverts
and footers change their words from page to page but not their make-up. Shapes
count for subtrees outside the page's article, and elsewhere for lists of links.

Hosts with few pages show no template, so elements that never hold article text
are also left out by their tag, role or class. Forms and names are doubtful
signs: an element that is or contains the page's article, or holds most of its
text, stays, and so do paragraphs and the words within them.

Paragraphs and headings alone are never deleted as a template, nor is a subtree
that holds most of its page's text. A subtree counts once for all pages with the
same text around it, so copied articles stay whole.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.session import checkpointed, read_table

#: A subtree belongs to the template if it is on this many pages and this share of its host's pages, copies aside.
MIN_PAGES = 5
MIN_SHARE = 0.05

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li td th tr tbody thead dt dd figcaption summary".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
#: Elements without text that a reader sees.
_SILENT = frozenset(
    "audio canvas datalist head iframe input noscript object script select style svg template textarea title video".split()
)
#: Elements without article text, wherever they stand.
_LEFT_OUT = frozenset("aside button dialog footer menu nav".split())
_LEFT_OUT_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words in a class or id that mark menus, notices, adverts and comments.
_LEFT_OUT_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification paywall popup promo "
    "promotion related respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a name and say only where a part is or how it looks.
_PLACE_NAMES = frozenset(
    "area bar block body bottom box buttons column container content fixed form group header icons inner item items left link "
    "links list main outer page panel post posts primary right row secondary section site slot text top unit wrap wrapper".split()
)
#: Of these, names of parts that often hold more text than a short article. Size alone doesn't save these.
_LARGE_NAMES = frozenset(
    "breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr menu nav navbar navigation related respond".split()
)
#: A new block element ends an open paragraph.
_ENDS_ITSELF = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}


class _Element:
    __slots__ = ("tag", "silent", "left_out", "main", "first_block", "doubt", "article", "shape", "inside", "in_prose", "link", "prose", "chars", "linked")

    def __init__(self, tag: str, parent: _Element | None, first_block: int, shape: str = ""):
        self.tag, self.first_block, self.shape = tag, first_block, shape
        self.silent = self.left_out = self.main = self.in_prose = self.link = False
        if parent:
            self.silent, self.left_out, self.main = parent.silent, parent.left_out, parent.main
            self.in_prose, self.link = parent.in_prose or tag in _PROSE, parent.link or tag == "a"
        self.doubt = self.article = ""
        self.inside: list[int] = []  # shapes of the elements in it; repetitions count once
        self.prose = tag in _PARAGRAPHS
        self.chars = self.linked = 0


class Subtree(NamedTuple):
    """An element with its blocks ``first`` to ``end``; ``shape`` is 0 if it holds paragraphs."""

    first: int
    end: int
    tag: str
    shape: int
    links: bool


def _names_left_out(attributes: str) -> list[str]:
    """The class names and ids that say that a part holds no article text."""
    found = []
    for name in attributes.split():
        words = {w for w in re.split(r"[-_\d]+", name) if w}
        if not _LEFT_OUT_NAMES.isdisjoint(words) and words <= _LEFT_OUT_NAMES | _PLACE_NAMES:
            found.append(name)
    return found


class PageParser(HTMLParser):
    """Collects ``blocks`` as ``[text, in main element, left out]`` and the ``subtrees`` around them.

    Blocks of doubtful elements that turn out to hold no article text are left out.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.subtrees: list[Subtree] = []
        self._doubts: dict[str, list[tuple[int, int]]] = {"small": [], "large": []}
        self._articles: dict[str, list[tuple[int, int]]] = {"article": [], "main": []}
        self._open = [_Element("", None, 0)]
        self._text: list[str] = []

    def read(self, html: str) -> PageParser:
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end()
        self._flush()
        self._settle_doubts()
        return self

    def _settle_doubts(self) -> None:
        """Leave out the doubtful elements that neither contain the page's article nor hold most of its text.

        Those that are often large come first. They stay only if they contain
        an article or main element that holds most of the page's text.
        """
        for doubt in ("large", "small"):
            if not self._doubts[doubt]:
                continue
            upto = [0]
            for text, _, left_out in self.blocks:
                upto.append(upto[-1] + (0 if left_out else len(text)))
            size = lambda span, upto=upto: upto[span[1]] - upto[span[0]]
            most = lambda span, upto=upto, size=size: 2 * size(span) > upto[-1]
            articles = [max(spans, key=size) for spans in self._articles.values() if spans]
            if doubt == "large":
                articles = [span for span in articles if most(span)]
            for first, end in self._doubts[doubt]:
                holds_article = any(first <= a and b <= end for a, b in articles)
                if not holds_article and (doubt == "large" or not most((first, end))):
                    for block in self.blocks[first:end]:
                        block[2] = True

    def _flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append([text, self._open[-1].main, self._open[-1].left_out])

    def _end(self) -> None:
        element = self._open[-1]
        if element.tag not in _INLINE:
            self._flush()
        self._open.pop()
        parent, span = self._open[-1], (element.first_block, len(self.blocks))
        parent.chars += element.chars
        parent.linked += element.linked
        if element.silent or (element.tag in _INLINE and element.tag != "a"):
            return
        shape = zlib.crc32(f"{element.tag} {element.shape} {element.inside}".encode("utf-8", "replace"))
        if parent.inside[-1:] != [shape]:
            parent.inside.append(shape)
        parent.prose |= element.prose
        if span[0] == span[1]:
            return
        if not element.left_out:
            if element.doubt:
                self._doubts[element.doubt].append(span)
            if element.article:
                self._articles[element.article].append(span)
        if element.tag not in _INLINE and element.tag not in _PROSE:
            self.subtrees.append(Subtree(*span, element.tag, 0 if element.prose else shape, 2 * element.linked >= element.chars))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            if tag not in _INLINE:
                self._flush()
            return
        if tag not in _INLINE:
            self._flush()
            self._close_implied(tag)
        parent = self._open[-1]
        names = dict(attrs)
        role = (names.get("role") or "").lower()
        given = f"{names.get('class') or ''} {names.get('id') or ''}".lower()
        element = _Element(tag, parent, len(self.blocks), re.sub(r"\d+", "", given))
        element.silent |= tag in _SILENT or "hidden" in names
        element.left_out |= tag in _LEFT_OUT or role in _LEFT_OUT_ROLES or (tag == "header" and not parent.main)
        element.article = next((x for x in ("main", "article") if x in (tag, role)), "")
        element.doubt = "small" if tag == "form" else ""
        free = tag not in _PARAGRAPHS and not (tag in _INLINE and parent.in_prose) and tag not in ("html", "body", "main")
        if free and not element.left_out and (found := _names_left_out(given)):
            if tag in _INLINE:
                element.left_out = True
            else:
                element.doubt = "small" if _LARGE_NAMES.isdisjoint(found) else "large"
        element.main = (parent.main or bool(element.article)) and not element.left_out
        if element.left_out != parent.left_out and tag in _INLINE:
            element.silent = True  # words beside it are in the same block
        self._open.append(element)

    def _close_implied(self, tag: str) -> None:
        """End an open paragraph, or the list item or cell before this one."""
        ended = _ENDS_ITSELF.get(tag, ("p",))
        for depth in range(len(self._open) - 1, 0, -1):
            open_ = self._open[depth].tag
            if open_ in ended:
                while len(self._open) > depth:
                    self._end()
                return
            if open_ not in _INLINE and open_ != "p":
                return

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._end()
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.silent:
            self._text.append(data)
            element.chars += len(data)
            element.linked += len(data) if element.link else 0


def _text_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big")


def _signed(value: int) -> int:
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


class PageParts(NamedTuple):
    """What one page gives to the count over its host.

    ``texts`` are its blocks, ``around`` the hashes of the subtrees around each,
    ``article`` whether its tags and names let a block stay. ``outside`` has a
    hash of the article text outside each subtree, ``whole`` one of all of it.
    """

    texts: list[str]
    around: list[list[int]]
    article: list[bool]
    outside: dict[int, int]
    whole: int


def page_parts(html: str) -> PageParts:
    """Parse a page. Without an article or main element, the whole body may be the article."""
    parser = PageParser().read(html)
    texts = [text for text, _, _ in parser.blocks]
    has_main = any(main and not left_out for _, main, left_out in parser.blocks)
    article = [not left_out and (main or not has_main) for _, main, left_out in parser.blocks]
    upto = [(0, 0, 0)]  # characters, those of the article, and the sum of its hashes
    for text, stays in zip(texts, article, strict=True):
        chars, own, total = upto[-1]
        upto.append((chars + len(text), own + stays * len(text), total + (_text_hash(text) if stays else 0)))
    around: list[list[int]] = [[] for _ in texts]
    outside: dict[int, int] = {}
    for first, end, tag, shape, links in parser.subtrees:
        chars, own, total = (b - a for a, b in zip(upto[first], upto[end], strict=True))
        if 2 * own >= upto[-1][1] if own else 2 * chars >= upto[-1][0]:
            continue
        found = [_signed(_text_hash("\0".join([tag, *(t for t, stays in zip(texts[first:end], article[first:end], strict=True) if stays or not own)])))]
        if shape and (not own or (links and not has_main)):
            found.append(_signed(_text_hash(f"shape {shape}")))
        for digest in found:
            outside[digest] = _signed(upto[-1][2] - total)
            for i in range(first, end):
                around[i].append(digest)
    return PageParts(texts, around, article, outside, _signed(upto[-1][2]))


def page_text(html: str) -> str:
    """The main text of a page on its own, by its tags and names alone."""
    parts = page_parts(html)
    return " ".join(text for text, stays in zip(parts.texts, parts.article, strict=True) if stays)


def parse_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, host, blocks, subtrees, page_text)`` of every page; null pages have no blocks.

    ``subtrees`` pairs each subtree's hash with that of the text outside it;
    ``page_text`` is the hash of the whole text.
    """
    blocks_type = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64())), ("article", pa.bool_())]))
    subtrees_type = pa.list_(pa.struct([("subtree", pa.int64()), ("outside", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                blocks, subtrees, page_texts = [], [], []
                for html in part.column("html"):
                    parts = page_parts(html.as_py() or "")
                    of_blocks = zip(parts.texts, parts.around, parts.article, strict=True)
                    blocks.append([{"text": t, "around": a, "article": s} for t, a, s in of_blocks])
                    subtrees.append([{"subtree": s, "outside": o} for s, o in parts.outside.items()])
                    page_texts.append(parts.whole)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("page_id"),
                        part.column("url"),
                        part.column("host"),
                        pa.array(blocks, blocks_type),
                        pa.array(subtrees, subtrees_type),
                        pa.array(page_texts, pa.int64()),
                    ],
                    names=["page_id", "url", "host", "blocks", "subtrees", "page_text"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", F.nullif(host, F.lit("")).alias("host"), "html").mapInArrow(
        parse,
        f"page_id {kind}, url string, host string, blocks array<struct<text: string, around: array<long>, article: boolean>>, "
        "subtrees array<struct<subtree: long, outside: long>>, page_text long",
    )


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(page_id, url, text, n_template)``: the main text of every row of ``pages`` (page_id, url, html).

    ``n_template`` counts the page's blocks that belong to its site's template.
    White space within a block becomes one blank; blocks are joined by one
    blank. Pages without html or main text have an empty text. Pages without a
    host are left to the rules for tags and names. Repeated rows are extracted
    one by one.
    """
    parsed = checkpointed(pages.sparkSession, parse_pages(pages))
    hosted = parsed.where(F.col("host").isNotNull())
    subtrees = hosted.select("host", F.explode("subtrees").alias("found")).select("host", "found.*").distinct()
    n_pages = hosted.select("host", "page_text").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    template = (
        subtrees.groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= min_pages)
        .join(n_pages, "host")
        .where(F.col("count") >= min_share * F.col("n_pages"))
        .groupBy(F.col("host").alias("template_host"))
        .agg(F.collect_list("subtree").alias("template"))
    )
    template = checkpointed(pages.sparkSession, template)
    of_template = lambda b: F.coalesce(F.arrays_overlap(b["around"], F.col("template")), F.lit(False))
    kept = F.filter("blocks", lambda b: b["article"] & ~of_template(b))
    return parsed.join(template, F.col("host") == F.col("template_host"), "left").select(
        "page_id",
        "url",
        F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"),
        F.size(F.filter("blocks", of_template)).alias("n_template"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Address, main text and its number of characters for every stored page, and the size of its site's template."""
    found = extract_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")
