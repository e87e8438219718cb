"""Extract the main text of web pages with two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides
blocks by their place in the page (menus, footers, forms and the like are never
main text), link density, length and stop-word density.  Short blocks stay
undecided, and so do long ones with few stop words: they can be code, a table
or another language.  The second pass gives each undecided block the label of
its nearest decided neighbour.

``article`` and ``main`` are hints, as pages also use them for teasers: an
undecided block goes by its neighbours in the same article if that has running
text.  On a page without any text full of stop words, long blocks count as
running text; without these too, what is marked as an article does.

Words such as ``sidebar`` in an element's class, id or role lower its blocks:
they are not main text.  They say nothing of an element that holds most of the
page's text (a wrapper can be named after what stands beside the text), and
nothing at all on a page that would be left without running text by them.  A
text of a line or two does not count as most of a page, unless it is all.

Defined results: a null or empty page has an empty text; broken markup is read
as far as it goes (an unclosed tag, comment or script ends with the page); repeated
rows give equal texts; an empty table gives an empty table.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockpulse.llm.words import text_slices
from blockpulse.session import table_path

#: Frequent words of a few languages; running text is full of them, menus are not.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from has have he her his in is it its not of on or she that the their they this to was were which will with you
    aber als am auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nicht sich sie sind und von war wie zu
    au aux avec ce ces cette dans de des du elle en est et il la le les mais ne nous ou par pas pour que qui se son sur un une vous
    al como con del el ella en era es esta la las lo los más no para pero por que se su sus un una y""".split()
)

LONG = 60  # characters from which a block can be decided by its words
NOTICE = 240  # characters that an advert or notice can have on a page with even less text
STOP_SHARE = 0.2
LINK_SHARE = 0.5

_RAW = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "textarea", "select", "title", "head"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
_ARTICLE = {"article", "main"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Words in an element's class, id or role that mark page furniture.
_HINTS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer gdpr masthead menu modal
    nav navbar navigation newsletter notice notices pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_OPEN = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
#: A quote opens a value only right after an equals sign; elsewhere it is an ordinary character.
_TAG = re.compile(r"""<(/?)([a-zA-Z!?][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    """Text between two block-level tags, and what its place in the page says of it."""

    furniture: bool
    article: int  # number of the innermost article around it, 0 for none
    hinted: tuple[int, ...]  # numbers of the elements around it whose names hint at furniture
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


def _is_hinted(attributes: str) -> bool:
    """Whether an element's names hint at page furniture."""
    return "=" in attributes and any(word in _HINTS for m in _NAMED.finditer(attributes) for word in re.split(r"[\s_-]+", (m[2] or m[3] or m[4] or "").lower()))


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order, without scripts, styles and comments."""
    blocks = [Block(False, 0, ())]
    stack: list[tuple[str, bool, int, tuple[int, ...]]] = []  # tag, and the place of a block in it
    open_tags: Counter[str] = Counter()
    links, at, end = 0, 0, len(page)

    def place() -> tuple[bool, int, tuple[int, ...]]:
        return stack[-1][1:] if stack else (False, 0, ())

    def close(tag: str) -> None:
        while stack:
            name = stack.pop()[0]
            open_tags[name] -= 1
            if name == tag:
                return

    while at < end:
        start = _OPEN.search(page, at)
        text = html.unescape(page[at : start.start() if start else end])
        if text:
            blocks[-1].pieces.append(text)
            if links:
                blocks[-1].linked += len("".join(text.split()))
        if not start:
            break
        if start[0] == "<!--":
            at = page.find("-->", start.end())
            at = end if at < 0 else at + 3
            continue
        found = _TAG.match(page, start.start())
        if not found:  # a tag that never ends takes the rest of the page with it
            break
        at, tag = found.end(), found[2].lower()
        if tag[0] in "!?":
            continue
        closing = bool(found[1])
        if tag in _RAW:
            if not closing and not found[3].endswith("/"):
                over = re.compile(rf"</{tag}\s*>|<body\b" if tag == "head" else rf"</{tag}\s*>", re.I).search(page, at)
                at = end if not over else over.start() if over[0][1] != "/" else over.end()
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br" or tag in _INLINE and "=" not in found[3] and not closing:
            if tag == "br":
                blocks[-1].pieces.append(" ")
            continue
        if closing:
            if open_tags[tag]:
                close(tag)
        elif tag not in _VOID:
            if tag in _CLOSED_BY_NEXT and open_tags[tag] and stack[-1][0] in (tag, *_INLINE):
                close(tag)
            furniture, article, hinted = place()
            article = len(blocks) if tag in _ARTICLE else article
            furniture = furniture or tag in _FURNITURE or tag == "header" and not article
            if not furniture and _is_hinted(found[3]):
                hinted = (*hinted, len(blocks))
            stack.append((tag, furniture, article, hinted))
            open_tags[tag] += 1
        if tag not in _INLINE or (blocks[-1].furniture, blocks[-1].article, blocks[-1].hinted) != place():
            if tag not in _INLINE:
                links = 0
            blocks.append(Block(*place()))
    return blocks


def main_text(page: str | None) -> str:
    """Main text of a page: its blocks joined by blank lines."""
    found = [(b, " ".join("".join(b.pieces).split())) for b in blocks_of(page or "")]
    found = [(b, text) for b, text in found if text]
    linked = [b.linked > LINK_SHARE * len(text.replace(" ", "")) for b, text in found]
    aside = _set_aside(found, linked)
    labels = [False if out or links else _is_running(text) or None for (_, text), out, links in zip(found, aside, linked)]
    for enough in (lambda b, text: len(text) >= LONG, lambda b, text: b.article):
        if True not in labels:
            labels = [True if label is None and enough(*x) else label for x, label in zip(found, labels)]
    articles: dict[int, list[int]] = {}
    for i, (block, _) in enumerate(found):
        if block.article and not aside[i]:
            articles.setdefault(block.article, []).append(i)
    told = 0  # up to here an article speaks for the blocks beside it; what follows its end does not belong to it
    for at in articles.values():
        if any(labels[i] for i in at):
            told = max(told, at[-1] + 1)
            # A single linked block can be a heading or a reference; several in a row are a menu.
            links = [False, *[linked[i] for i in at], False]
            own = [None if links[k + 1] and not links[k] and not links[k + 2] else labels[i] for k, i in enumerate(at)]
            for i, label in zip(at, inherit(own)):
                labels[i] = label
    labels = inherit(labels[:told]) + inherit([False, *labels[told:]])[1:] if told else inherit(labels)
    return "\n\n".join(text for (_, text), label in zip(found, labels) if label)


def _set_aside(found: list[tuple[Block, str]], linked: list[bool]) -> list[bool]:
    """Which blocks are furniture, by tag or by the names of elements around them."""
    sizes = [0 if b.furniture or links else len(text) for (b, text), links in zip(found, linked)]
    total, held = sum(sizes), Counter()
    for (block, _), size in zip(found, sizes):
        for element in block.hinted:
            held[element] += size
    wrappers = {e for e, size in held.items() if size == total or size >= NOTICE and 2 * size > total}
    hinted = [not wrappers.issuperset(b.hinted) for b, _ in found]
    lost = sum(size for size, out in zip(sizes, hinted) if out)
    if lost == total or lost >= NOTICE and total - lost < LONG:
        hinted = [False] * len(found)
    return [b.furniture or out for (b, _), out in zip(found, hinted)]


def _is_running(text: str) -> bool:
    """Whether a text is long and full of stop words."""
    if len(text) < LONG:
        return False
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * max(len(words), 1)


def inherit(labels: list[bool | None]) -> list[bool]:
    """Give each undecided block (None) its nearest decided neighbour's label; of two equally near, True wins."""
    far = len(labels) + 1
    near = [[far, False] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        distance, label = far, False
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (distance + 1, label)
            if distance < near[i][0] or distance == near[i][0] and distance < far and label:
                near[i] = [distance, label]
    return [label for _, label in near]


def extract_pages(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_column`` in place of the HTML; a column of that name is replaced."""
    kept = [c for c in pages.columns if c not in (html_column, text_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, html_column):
            texts = pa.array([main_text(page) for page in part.column(html_column).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], texts], [*kept, text_column])

    return pages.mapInArrow(run, T.StructType([*[pages.schema[c] for c in kept], T.StructField(text_column, T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``, and its length in characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
