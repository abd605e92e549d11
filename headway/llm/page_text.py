"""Main text of web pages, found with page templates deduced from pages of the same host."""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.session import job_dir

MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
                    re.S)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

# HTML elements by what they mean for the text.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
SIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "fieldset", "head"}
CLOSES_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
                    "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Words in class, id or role that mark a part as not belonging to the article.
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
              "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
              "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
              "notices", "pagination", "popup", "promo", "related", "replies", "respond", "search", "share", "sharing",
              "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
# First and last words of names that tell a state of the page, such as has-sidebar or comments-open.
STATE_WORDS = {"has", "is", "no", "with", "without", "open", "closed", "enabled"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}

LEAST_PAGES = 3
# A part named like a side part is taken for the article if nothing else is and it holds this many words.
LEAST_WORDS = 50
BROADCAST_PLACES = 1_000_000
PLACE = "array<struct<place:long,times:int,text:long>>"


class Side(IntEnum):
    """What tells that a part stands beside the article."""
    NOTHING = 0
    NAME = 1
    ELEMENT = 2
    COMMENT = 3


class Block(NamedTuple):
    """Text between two borders of block elements; ``path`` names the elements around it, outermost first."""
    path: tuple[str, ...]
    side: Side
    article: bool
    linked: bool
    text: str


def _mark(name: str, attributes: str) -> tuple[str, Side]:
    """An element's name with its class, id and role, and what its names say about its place."""
    side = Side.ELEMENT if name in SIDE else Side.NOTHING
    marks = [(k.lower(), a or b or c) for k, a, b, c in ATTRIBUTE.findall(attributes)]
    names = [n for k, value in marks if k in ("class", "id", "role") for n in value.split()]
    if name not in ("html", "body"):
        if any(k == "hidden" for k, _ in marks):
            side = Side.ELEMENT
        for words in (re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", n).lower()) for n in names):
            if not words or words[0] in STATE_WORDS or words[-1] in STATE_WORDS:
                continue
            if COMMENT_WORDS & set(words):
                side = Side.COMMENT
            elif SIDE_WORDS & set(words) and not (words[-1] == "header" and ARTICLE_WORDS & set(words)):
                side = max(side, Side.NAME)
    return " ".join([name, *sorted(re.sub(r"[0-9]+", "", n) for n in names)]), side


def blocks(page: str, opened: Counter | None = None) -> Iterator[Block]:
    """The blocks of a page, in page order; ``opened`` counts the elements by path.

    The innermost article or main element decides over menus and the like that
    were left open before it, but not over reader comments.
    """
    stack: list[tuple[str, tuple[str, ...], Side, bool]] = [("", (), Side.NOTHING, False)]
    at, parts, linked, in_link = 0, [], 0, False

    def block() -> Iterator[Block]:
        if text := " ".join(entities.unescape("".join(parts)).split()):
            yield Block(*stack[-1][1:], linked > len(text) / 2, text)

    while m := MARKUP.search(page, at):
        closing, name = m[1], (m[2] or "").lower()
        parts.append(page[at:m.start()])
        linked += in_link * (m.start() - at)
        at = m.end()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not closing
            continue
        yield from block()
        parts.clear()
        linked = 0
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name in UNREAD:
            if not m[3].endswith("/"):  # nothing up to its end tag is markup or text
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name not in EMPTY:
            if name in CLOSES_PARAGRAPH and stack[-1][0] == "p" or name == stack[-1][0] in ("li", "dt", "dd", "tr", "td"):
                stack.pop()
            mark, side = _mark(name, m[3])
            _, path, outer, article = stack[-1]
            if name in ("article", "main") and side == Side.NOTHING and outer != Side.COMMENT:
                outer, article = Side.NOTHING, True
            elif name == "header" and article and side == Side.ELEMENT:
                side = Side.NOTHING  # the head of the article
            elif name in ("article", "main"):
                article = False
            stack.append((name, (*path, mark), max(outer, side), article))
            if opened is not None:
                opened[stack[-1][1]] += 1
    parts.append(page[at:])
    yield from block()


def _number(value: object) -> int:
    """A 64-bit number for a path or text, the same in every process."""
    return xxhash.xxh3_64_intdigest(repr(value)) - (1 << 63)


def _places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per page and path: how often the element occurs, and a hash of the text directly in it."""
    for pages in batches:
        out = []
        for page in pages.to_pylist():
            times, texts = Counter(), {}
            for block in blocks(page, times):
                texts.setdefault(block.path, []).append(block.text)
            out.append([{"place": _number(p), "times": n, "text": _number(texts[p]) if p in texts else None}
                        for p, n in times.items()])
        yield pa.array(out, pa.list_(pa.struct([("place", pa.int64()), ("times", pa.int32()), ("text", pa.int64())])))


def page_templates(pages: DataFrame) -> DataFrame:
    """The template of each host: ``host``, ``frame`` and ``fixed``, two lists of places.

    A place is a path of elements; its occurrence vector says how often it occurs
    on each page of the host. Places with the same vector form a class, which is
    valid if it spans at least LEAST_PAGES different pages and occurs once on
    each of them. These classes make up the frame. They nest as their elements
    do, and what lies directly within one of their elements, repeated paragraphs
    included, is one slot. Places whose text never changes are fixed; a host
    where no text changes has no template.
    """
    places = F.arrow_udf(_places, PLACE)
    # Equal pages say no more about the template than one of them.
    found = (pages.where(F.col("html").isNotNull())
             .select("host", F.xxhash64("html").alias("page"), places(F.col("html")).alias("places"))
             .dropDuplicates(["host", "page"]).select("host", "page", F.inline("places")))
    vectors = found.groupBy("host", "place").agg(
        F.count("*").alias("pages"), F.max("times").alias("times"), F.min("text").alias("low"),
        F.max("text").alias("high"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"))
    same = F.col("low") == F.col("high")
    classes = (vectors.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector")
               .agg(F.collect_list(F.when(F.col("times") == 1, F.col("place"))).alias("frame"),
                    F.collect_list(F.when(same, F.col("place"))).alias("fixed"),
                    F.count(F.when(~same, 1)).alias("changing")))
    return (classes.groupBy("host")
            .agg(F.flatten(F.collect_list("frame")).alias("frame"), F.flatten(F.collect_list("fixed")).alias("fixed"),
                 F.sum("changing").alias("changing"))
            # Where no text changes at all, there is nothing to tell the template from.
            .where(F.col("changing") > 0).select("host", "frame", "fixed"))


def main_text(page: str, frame: set[int], fixed: set[int]) -> str:
    """Text of the slots that make up the article, one line per block.

    Each block belongs to the slot of the innermost frame element around it.
    Slots inside article or main elements are the article, where there are any.
    Otherwise all slots are, without fixed text, side parts and slots that
    consist mostly of links.
    """
    slots: dict[int, list[tuple[int, Block]]] = {}
    numbers: dict[tuple[str, ...], int] = {}

    def number(path: tuple[str, ...]) -> int:
        if path not in numbers:
            numbers[path] = _number(path)
        return numbers[path]

    owners: dict[tuple[str, ...], int] = {}
    for order, block in enumerate(blocks(page)):
        if block.path not in owners:
            around = (number(block.path[:k]) for k in range(len(block.path), 0, -1))
            owners[block.path] = next((n for n in around if n in frame), 0)
        slots.setdefault(owners[block.path], []).append((order, block))

    def text(chosen: Iterable[tuple[int, Block]]) -> str:
        return "\n".join(block.text for _, block in sorted(chosen))

    marked = [b for slot in slots.values() for b in slot if b[1].article and b[1].side == Side.NOTHING]
    if marked:
        return text(marked)
    open_slots = [[b for b in slot if number(b[1].path) not in fixed] for slot in slots.values()]
    prose = [slot for slot in open_slots
             if sum(len(b.text) for _, b in slot if b.linked) <= sum(len(b.text) for _, b in slot) / 2]
    chosen = [b for slot in prose for b in slot if b[1].side == Side.NOTHING]
    if chosen:
        return text(chosen)
    named = [[b for b in slot if b[1].side == Side.NAME] for slot in prose]
    return text(b for slot in named if sum(len(b.text.split()) for _, b in slot) >= LEAST_WORDS for b in slot)


def _article_texts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for pages, frames, fixed in batches:
        yield pa.array([main_text(page or "", set(f or ()), set(x or ()))
                        for page, f, x in zip(pages.to_pylist(), frames.to_pylist(), fixed.to_pylist())], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page (columns page_id, url, html).

    Templates are deduced per host, saved, and joined back to the pages; up to
    BROADCAST_PLACES places they are sent to all workers, so that pages stay
    where they are. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by line breaks. Null or empty pages
    give an empty text; pages without a usable url share one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    folder = job_dir(pages.sparkSession, "page-templates")
    page_templates(hosted).write.parquet(f"{folder}/templates")
    templates = pages.sparkSession.read.parquet(f"{folder}/templates")
    places = templates.agg(F.sum(F.size("frame") + F.size("fixed"))).first()[0] or 0
    joined = hosted.join(F.broadcast(templates) if places <= BROADCAST_PLACES else templates, "host", "left")
    article_text = F.arrow_udf(_article_texts, "string")
    return joined.select("page_id", "url", article_text("html", "frame", "fixed").alias("text"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
