"""The main text of HTML pages by tag-path ratios.

A page's text lies in blocks, and every block has a path of tags from the root.
Blocks with the same path play the same part in the page, so text length, link
text and punctuation are summed for each path. Paths whose neighbours in the
page are rich in text gain from them; a threshold on the smoothed values finds
paths that surely belong to the article. The element around all of them holds
the article, and all its text counts, also short lists, tables and links.
Article and main elements are taken as that element, unless the scores find far
more text beside them, as on pages that mark only their teasers so.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math canvas object xmp noembed noframes".split())
#: Elements that never belong to an article.
AROUND = frozenset("nav header footer aside form button select dialog menu head".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr").split())
#: Words in class, id or role that mark parts around an article.
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|"
    r"comments?|replies|respond|discussion|disqus|cookies?|consent|notice|gdpr|modal|popup|overlay|newsletter|subscribe|signup|login|share|sharing|"
    r"social|related|recommended|pagination|pager|search|toolbar|contentinfo|complementary|dialog|alert)(?:$|[\s_-])", re.I)
#: Class names of the layout around an article that has, or lacks, such a part beside it.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:(?:has|with|no|without)-\S+|content-sidebar\S*)", re.I)
#: Paragraph-like elements, which end an open one of their kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset((
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul").split())

#: Elements that are parts of a text and don't hold a whole article.
PARTS = frozenset("p li dt dd ul ol dl h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption table thead tbody tfoot tr td th".split())

# quotes count only after an equals sign, as in browsers
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MARKS = re.compile(r"[.,;:!?…。、！？¿¡]")


#: Text of the longest article or main element counts this many times when it competes with text beside them.
NAMED_WEIGHT = 20


class _Element:
    """An open or closed element, with what holds for all text in it; ``named`` is the number of the article or main element around it, or 0."""

    __slots__ = ("name", "path", "above", "order", "outside", "named")

    def __init__(self, name: str, path: int, above: _Element | None, order: int, outside: bool, named: int) -> None:
        self.name, self.path, self.above, self.order, self.outside, self.named = name, path, above, order, outside, named


class _Block:
    __slots__ = ("element", "text", "linked")

    def __init__(self, element: _Element, text: str, linked: int) -> None:
        self.element, self.text, self.linked = element, text, linked


def _blocks(page: str) -> list[_Block]:
    """The texts between block elements that aren't outside the article, each with the block element around it.

    Elements know what holds for those around them, so the time doesn't grow
    with the number of open ones.
    """
    blocks: list[_Block] = []
    root = _Element("", 0, None, 0, False, 0)
    paths: dict[tuple[int, str], int] = {}
    # for each open element: its name, the nearest block element, whether it is outside itself, and with all around it
    stack: list[tuple[str, _Element, bool, bool]] = [("", root, False, False)]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    linked, at, size, order, met, prose = 0, 0, len(page), 0, False, False

    def end_block() -> None:
        nonlocal linked, prose
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not stack[-1][3]:
            blocks.append(_Block(stack[-1][1], text, linked))
            prose = prose or bool(MARKS.search(text))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if is_open["a"]:
            linked += len(text)

    def close(name: str) -> None:
        while True:
            last = stack.pop()[0]
            is_open[last] -= 1
            if last == name:
                return

    while at < size:
        found = TOKEN.search(page, at)
        if not found:
            add(page[at:])
            break
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if found[1]:
            if is_open[name] > 0:
                close(name)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if name in VOID:
            continue
        if name in ENDS_PARAGRAPH and is_open["p"] > 0:
            close("p")
        elif name in CLOSES and name != "p" and stack[-1][0] in CLOSES[name]:
            close(stack[-1][0])
        names = " ".join(a or b or c for a, b, c in NAMED.findall(found[3])) if found[3] else ""
        named = names and name not in ("html", "body") and ROLES.search(LAYOUT.sub("", names))
        if name in ("article", "main"):
            # whatever holds the page's first article is no side part, unless the page has had its text before
            if not named and not met and not prose:
                around = False
                for i, (n, element, own, _) in enumerate(stack):
                    own = own and n in AROUND
                    around = around or own
                    stack[i] = (n, element, own, around)
                met = True
            outside = False
        elif (is_open["article"] > 0 or is_open["main"] > 0) and "header" in (name, named and named[0].strip(" _-\t\r\n").lower()):
            outside = False  # the title of the article
        else:
            outside = name in AROUND or bool(named)
        above = stack[-1][1]
        around = outside or stack[-1][3]
        if name not in INLINE:
            order += 1
            path = paths.setdefault((above.path, f"{name}.{names}"), len(paths) + 1)
            above = _Element(name, path, above, order, around, above.named or order * (name in ("article", "main")))
        stack.append((name, above, outside, around))
        is_open[name] += 1
    end_block()
    return blocks


def _rich(blocks: list[_Block], limit: float) -> list[_Block]:
    """The blocks whose paths are rich in text and punctuation, compared with the page."""
    _, of = np.unique([b.element.path for b in blocks], return_inverse=True)
    length = np.bincount(of, [len(b.text) - min(b.linked, len(b.text)) for b in blocks])
    whole = np.bincount(of, [len(b.text) for b in blocks])
    marks = np.bincount(of, [len(MARKS.findall(b.text)) for b in blocks])
    count = np.bincount(of)
    # text and punctuation for each block of a path
    ratio = length / count * np.log2(2 + marks / count)
    smooth = np.convolve(np.pad(ratio[of], 2, mode="edge"), [0.1, 0.2, 0.4, 0.2, 0.1], "valid")
    # paths of links don't gain from their neighbours' text
    fused = np.maximum(ratio, np.bincount(of, smooth) / count) * length / whole
    keep = (fused >= limit * np.average(fused, weights=whole)) & (length > 0)
    return [b for b, i in zip(blocks, of) if keep[i]]


def _around(rich: list[_Block]) -> _Element:
    """The innermost element around all of these blocks that can hold a whole article."""
    # elements are numbered as they open, so the first and the last one enclose the others
    one, other = (pick((b.element for b in rich), key=lambda e: e.order) for pick in (min, max))
    while one is not other:
        if one.order > other.order:
            one, other = other, one
        other = other.above
    # a cell with blocks of its own is layout, not part of a table
    if one.name == "td" and all(b.element is not one for b in rich):
        return one
    while one.name in PARTS:
        one = one.above
    return one


def _within(blocks: list[_Block], top: _Element) -> list[_Block]:
    known = {top.order: True, 0: top.order == 0}
    out = []
    for b in blocks:
        e, passed = b.element, []
        while e.order not in known:
            passed.append(e.order)
            e = e.above
        known.update(dict.fromkeys(passed, known[e.order]))
        if known[b.element.order]:
            out.append(b)
    return out


def main_text(page: str, limit: float = 0.2) -> str:
    """The article of a page: its blocks, in page order, with an empty line between them.

    Path scores find text that surely belongs to the article. If it lies in
    article or main elements, all their text counts, else all text of the element
    around it.
    """
    blocks = _blocks(page)
    rich = _rich(blocks, limit) if blocks else []
    named = [b for b in blocks if b.element.named]
    inside: Counter[int] = Counter()
    for b in named:
        inside[b.element.named] += len(b.text)
    beside = [b for b in rich if not b.element.named]
    if not named or NAMED_WEIGHT * max(inside.values()) < sum(len(b.text) for b in beside):
        named = _within(blocks, _around(beside)) if beside else []
    return "\n\n".join(b.text for b in named)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) if page.is_valid else "" for page in batch["html"]]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page, from its whole HTML.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns
    page_id, url and text, a row for each row of ``pages``. Character references
    are decoded, and white space within a block becomes one space. Text is empty
    for null, for empty pages and for pages without an article.
    """
    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(_extracted, "page_id long, url string, text string"))
