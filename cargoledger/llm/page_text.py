"""Main text of web pages without the template of their site.

Every element's subtree gets a hash of its tags and text. Spark counts on how
many pages of a host each hash occurs; subtrees that recur across many of them
belong to the site and are deleted. Parts that differ from page to page are
known by their structure (reader comments repeat author, date and text; boxes
of links lead to the same site) or by their element names and class words.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import work_dir

# Comments, elements whose content is not markup, then any tag with its attributes; all may run to the end unclosed.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|svg|iframe|title|select)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*+(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
LEFT_OUT = frozenset("aside button dialog fieldset footer form head header menu nav object".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo|promotion|related|replies|share|sharing|sidebar|social|sponsor|sponsored|subscribe)"
)
# A whole class name made of such words only: "cookie-banner", but not "has-sidebar".
SIDE_PART = re.compile(rf"(?<!\S){_SIDE_WORD}(?:[-_]+(?:{_SIDE_WORD}|\d+))*(?!\S)", re.I)
# Class names of boxes with such parts: "ad-slot", "comment-list", but no states such as "comments-open".
SIDE_BOX = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|comments?|consent|cookies?|newsletter|sponsor|sponsored)[-_]+"
    r"(?!(?:open|closed|enabled|disabled|on|off|free)(?!\S))[a-z]",
    re.I,
)
HREF = re.compile(r"""\bhref\s*=\s*["']?\s*([^"'\s>]+)""", re.I)
AWAY = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//|mailto:|tel:", re.I)
DATE = re.compile(
    r"\b\d{1,4}[./-]\d{1,2}[./-]\d{2,4}\b|\b\d{1,2}:\d\d\b|\b\d{1,2}\.?\s+(?:de\s+)?[^\W\d]{3,}\.?,?\s+(?:de\s+)?\d{4}\b"
    r"|\b[^\W\d]{3,}\.?\s+\d{1,2},\s*\d{4}\b|\b\d+\s+\w+\s+ago\b|\b(?:vor|hace|il y a)\s+\d+\b",
    re.I,
)
# Characters of an author's name or a date at most; an article has begun once more text than that was seen.
BYLINE = 60
NOTES = frozenset("article div li section".split())
LINK_BOXES = frozenset("div ol section ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Never main text on their own, however long.
ALWAYS_SIDE = frozenset("aside button dialog footer head menu nav".split())


class Side:
    """An element that its name or classes mark as no main text, and the one around it."""

    __slots__ = ("name", "outer", "chars", "main", "article", "hidden")

    def __init__(self, name: str, outer: Side | None):
        self.name, self.outer, self.chars, self.main, self.article, self.hidden = name, outer, 0, False, False, True


class Element:
    __slots__ = (
        "name", "start", "side", "article", "link", "digest", "size", "prose", "own_link", "heading", "lead", "notes", "links", "linked", "chars"
    )

    def __init__(self, name: str, start: int, side: Side | None, article: bool, link: bool, prose: int = 0, own_link: bool = False):
        self.name, self.start, self.side, self.article, self.link = name, start, side, article, link
        self.prose, self.own_link, self.heading = prose, own_link, name in HEADINGS
        self.lead: list[tuple[str, bool]] = []  # the first texts inside and whether they are marked as times
        self.notes: list[tuple[int, int]] = []  # where the parts of children that read like comments begin and end
        self.links, self.linked, self.chars = 0, 0, 0  # links to the same site, their text, all text
        self.digest = zlib.crc32(name.encode())
        self.size = 0  # parts inside, those of deleted subtrees included


def _is_note(e: Element) -> bool:
    """Whether an element reads like a comment: a name, soon a date, then text, and no heading."""
    if e.name not in NOTES or e.heading or len(e.lead) < 3:
        return False
    name, timed = e.lead[0]
    if timed or len(name) > BYLINE or name.endswith((".", "!", "?")) or DATE.search(name):
        return False
    return any(timed or (len(text) <= BYLINE and DATE.search(text)) for text, timed in e.lead[1 : min(3, len(e.lead) - 1)])


def read_page(page: str, template: frozenset[int] = frozenset(), host: str = "") -> tuple[str, set[int]]:
    """Main text of a page and the hashes of its subtrees with text.

    Subtrees whose hash is in `template` give no text. If the page has article or
    main elements with text, only they count. Side parts give no text, unless they
    hold the main element or, on a page with no article outside them, more than
    half of the text that is no link. Headings in an article's header stay.

    Once the text has begun, two or more neighbours that read like comments are
    left out, and boxes with two or more links that consist mostly of links to
    the page's own site: relative ones and those that name `host`, as links for
    sharing do. A page that begins with such parts, as a forum does, keeps them.
    """
    parts: list[tuple[str, bool, Side | None]] = []  # text or a block's end (""), whether it lies in an article, and in which side part
    sides: list[Side] = []
    total, prose, free_article = 0, 0, False
    hashes: set[int] = set()
    stack = [Element("", 0, None, False, False)]

    def close() -> None:
        e = stack.pop()
        if e.name not in INLINE and e.size:
            hashes.add(e.digest)
            if e.digest in template:
                del parts[e.start :]
            elif e.prose > BYLINE and e.name in LINK_BOXES and e.links > 1 and 5 * e.linked >= 4 * e.chars:
                del parts[e.start :]
            elif len(e.notes) > 1:
                for start, end in reversed(e.notes):
                    del parts[start:end]
        above = stack[-1]
        if e.prose > BYLINE and _is_note(e):
            above.notes.append((e.start, len(parts)))
        above.digest = zlib.crc32(e.digest.to_bytes(8, "big"), above.digest) | e.size << 32
        above.size += e.size
        above.heading |= e.heading
        above.links += e.links
        above.linked += e.linked
        above.chars += e.chars
        if len(above.lead) < 4:
            above.lead += e.lead[: 4 - len(above.lead)]
        if e.name not in INLINE:
            parts.append(("", e.article, None))
            above.size += 1

    def add(text: str) -> None:
        nonlocal total, prose, free_article
        top = stack[-1]
        if text and not text.isspace():
            top.digest = zlib.crc32(" ".join(text.split()).encode(), top.digest)
            free_article |= top.article and top.side is None
            size = 0 if top.link else len(text)
            total += size
            side = top.side
            while side:
                side.chars += size
                side = side.outer
            if not (top.link or top.side or top.name in HEADINGS):
                prose += size
            top.chars += len(text)
            if top.own_link:
                top.linked += len(text)
            if len(top.lead) < 4 and any(map(str.isalnum, text)):
                top.lead.append((html.unescape(text).strip(), top.name == "time"))
        if text:
            top.size += 1
            parts.append((html.unescape(text), top.article, top.side))

    at = 0
    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE and not m["close"]:
            parts.append(("", stack[-1].article, None))
            stack[-1].size += 1
        if m["close"]:
            if any(e.name == name for e in stack):
                while stack[-1].name != name:
                    close()
                close()
        elif name in VOID:
            add(" ")
        else:
            if name in CLOSED_BY_NEXT:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name == name:
                        while len(stack) > depth:
                            close()
                        break
                    if stack[depth].name not in INLINE and stack[depth].name not in CLOSED_BY_NEXT:
                        break
            named = " ".join("".join(x) for x in NAMED.findall(m["attributes"])) if m["attributes"] else ""
            above = stack[-1]
            side, article = above.side, above.article or name in ("article", "main")
            if name in HEADINGS and side and side.name == "header" and side.article:
                side = side.outer
            if name in LEFT_OUT or (named and name not in ("html", "body", "main") and (SIDE_PART.search(named) or (name != "article" and SIDE_BOX.search(named)))):
                side = Side(name, side)
                side.article = above.article
                sides.append(side)
            holder = side if name == "main" else None
            while holder:
                holder.main, holder = True, holder.outer
            target = HREF.search(m["attributes"]) if name == "a" else None
            own = bool(target) and (not AWAY.match(target[1]) or (host != "" and host in target[1].lower()))
            stack.append(Element(name, len(parts), side, article, above.link or name == "a", prose, above.own_link or own))
            stack[-1].links = int(own)
    add(page[at:])
    while len(stack) > 1:
        close()
    for side in sides:  # outer ones come first
        most = not free_article and side.name not in ALWAYS_SIDE and 2 * side.chars > total
        side.hidden = bool(side.outer and side.outer.hidden) or not (side.main or most)
    shown = [(text, article) for text, article, side in parts if not (side and side.hidden)]
    main = any(a and t and not t.isspace() for t, a in shown)
    blocks, block = [], []
    for text, article in [*shown, ("", True)]:
        if text:
            if article or not main:
                block.append(text)
        elif block:
            if joined := " ".join("".join(block).split()):
                blocks.append(joined)
            block = []
    return "\n".join(blocks), hashes


def host_of(url: str) -> Column:
    """Lower-cased host of a URL column, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def site_templates(pages: DataFrame, least_pages: int = 5, least_share: float = 0.5) -> DataFrame:
    """Per host the hashes of subtrees on at least `least_share` of its pages and `least_pages` of them.

    Pages of a host with the same main text count as one, so copies of an article
    do not make it a template. A page holds few subtrees, so a host has at most
    1 / least_share times as many.
    """

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            read = [read_page(page.as_py() or "", host=host.as_py()) for host, page in zip(b.column(0), b.column(1))]
            texts = [int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for text, _ in read]
            subtrees = pa.array([[-1, *sorted(found)] for _, found in read], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.int64()), subtrees], ["host", "text", "subtrees"])

    read = pages.select(host_of("url").alias("host"), "html").mapInArrow(hashes, "host string, text bigint, subtrees array<bigint>")
    different = read.groupBy("host", "text").agg(F.min("subtrees").alias("subtrees"))
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count()
    sizes = counts.where("subtree = -1").select("host", F.col("count").alias("pages"))
    often = counts.where((F.col("subtree") >= 0) & (F.col("count") >= least_pages)).join(sizes, "host")
    return often.where(F.col("count") >= least_share * F.col("pages")).groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace html by text, the page's main text; needs url. Other columns stay, but for an earlier text.

    Blocks are joined by line breaks, white space inside a block is one blank.
    Null, empty and textless pages give an empty text; a page without a host is
    compared with the others without one.
    """
    spark = pages.sparkSession
    path = work_dir(spark, "site-templates")
    site_templates(pages).write.parquet(path)  # read back, so that Spark knows its size and may broadcast it
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(b.column("html"), b.column("template").to_pylist(), b.column("host").to_pylist())
            texts = [read_page(page.as_py() or "", frozenset(template or ()), host)[0] for page, template, host in rows]
            yield pa.RecordBatch.from_arrays([*b.column("kept").flatten(), pa.array(texts, pa.string())], [*kept, "text"])

    templates = spark.read.schema("host string, template array<bigint>").parquet(path)
    own = pages.select(F.struct(*kept).alias("kept"), "html", host_of("url").alias("host")).join(templates, "host", "left")
    return own.mapInArrow(extract, pages.select(*kept).schema.add("text", "string"))


def run_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))
