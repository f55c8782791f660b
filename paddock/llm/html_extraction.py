"""Main text of web pages by tag-path ratios.

A page is cut into text blocks, each named by its root-to-leaf path of tags.  Text length and punctuation are
averaged per path, smoothed over neighbouring blocks in page order, multiplied, and compared with a share of the
page's best value.  Paths above it are content; the smallest element that holds them all is the article, whose
headings, captions and short lines belong to it too, as do those right before and after it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/>])(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+(?<=/)>"  # empty elements
    r"|<(script|style|noscript|template|title|textarea|iframe|svg|math|object|canvas)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul caption option optgroup".split())
#: An opening tag of the key ends an open element of the listed kinds, unless one of LIMITS lies between them.
ENDS = defaultdict(frozenset, {
    "li": frozenset(["li"]), "dd": frozenset(["dd", "dt"]), "dt": frozenset(["dd", "dt"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
    "body": frozenset(["head"]), "option": frozenset(["option"])})
LIMITS = frozenset(["ul", "ol", "dl", "table", "menu", "select"])

#: Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("head nav footer aside button select datalist menu dialog label fieldset".split())
#: A class or id that has one of these words says that its element holds no article text either, ...
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login social share "
    "sharing sidebar widget widgets menu navbar nav navigation breadcrumb breadcrumbs pagination pager comment comments "
    "disqus respond replies reply related recommended header footer masthead toolbar search".split())
#: ... if its other words are numbers or only name a place or a kind of box.
PLACE_WORDS = frozenset(
    "site page main top bottom left right center inner outer upper lower primary secondary global mobile desktop sticky fixed "
    "box block area section container wrapper wrap panel bar row col column group slot unit zone list links items item icons "
    "buttons button text body content form card cards area posts post articles article stories story news author thread".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？…]")

class Block(NamedTuple):
    """A text block outside boilerplate."""

    text: str
    path: tuple[str, ...]
    #: Ids of the elements around it, from the outermost.
    within: tuple[int, ...]
    #: The outermost article or main element that holds it (0: none).
    article: int
    #: Share of its characters inside links.
    linked: float


class _Element(NamedTuple):
    tag: str
    boilerplate: bool
    id: int
    article: int


def _names_boilerplate(label: str, in_article: bool) -> bool:
    """Whether a class or id such as ``site-footer`` or ``related-posts`` stands for boilerplate."""
    words = [w for w in re.split(r"[^a-z0-9]+", label) if w and not w.isdigit()]
    named = [w for w in words if w in BOILERPLATE_WORDS and not (w == "header" and (in_article or len(words) > 1 and "site" not in words))]
    return bool(named) and all(w in BOILERPLATE_WORDS or w in PLACE_WORDS for w in words)


def _is_hidden(attributes: list[tuple[str, str]]) -> bool:
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes)


def _looks_like_boilerplate(tag: str, attributes: list[tuple[str, str]], in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    return tag == "form" or any(
        name == "role" and value.strip() in BOILERPLATE_ROLES
        or name in ("class", "id") and any(_names_boilerplate(label, in_article) for label in value.split()) for name, value in attributes)


def text_blocks(page: str) -> tuple[list[Block], set[int]]:
    """The page's text blocks outside boilerplate, and the ids of its article elements.

    An element that only looks like boilerplate by its name or a form around it counts as such unless it holds the page:
    at least half of all text with the first main element, article or main heading, or all text there is."""
    blocks: list[Block] = []
    stack: list[_Element] = []
    pieces: list[str] = []
    in_link = linked = elements = 0
    doubtful, articles, holders = set(), set(), set()

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, tuple(x.tag for x in stack if x.tag in BLOCKS), tuple(x.id for x in stack),
                                    stack[-1].article if stack else 0, min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not (stack and stack[-1].boilerplate):
            pieces.append(text)
            if in_link:
                linked += len(text)

    def close(at: int) -> None:
        if any(x.tag in BLOCKS for x in stack[at:]):
            end_block()
        del stack[at:]

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if tag == "a":
                in_link = 0
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag == tag:
                    close(k)
                    break
            continue
        if tag == "br":
            add(" ")
        if tag in VOID:
            continue
        if tag == "a":
            in_link = 1
        block = tag in BLOCKS
        if block:
            end_block()
            ends = ENDS[tag] | {"p"}
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag in ends:
                    close(k)
                    break
                if stack[k].tag in LIMITS:
                    break
        above = stack[-1] if stack else _Element("", False, 0, 0)
        attributes = [(n.lower(), (a or b or c).lower()) for n, a, b, c in ATTRIBUTE.findall(m[4])]
        doubt = _looks_like_boilerplate(tag, attributes, above.article > 0)
        drop = (above.boilerplate or tag in BOILERPLATE_TAGS or tag == "header" and not above.article or _is_hidden(attributes)
                or doubt and not block)
        if block or drop and not m[4].endswith("/"):
            if drop and not block and not above.boilerplate:
                add(" ")
            elements += 1
            stack.append(_Element(tag, drop, elements, above.article or (elements if tag in ("article", "main") else 0)))
            if doubt:
                doubtful.add(elements)
            elif tag in ("article", "main", "h1") and not drop and not holders:
                holders = {x.id for x in stack}
            if tag == "article":
                articles.add(elements)
    add(page[at:])
    end_block()

    if doubtful:
        held, total = defaultdict(int), sum(len(b.text) for b in blocks)
        for b in blocks:
            for element in doubtful & {*b.within}:
                held[element] += len(b.text)
        rejected = {e for e in doubtful if 2 * held[e] < total or e not in holders}
        blocks = [b for b in blocks if not rejected & {*b.within}] or blocks
    return blocks, articles


def path_scores(blocks: list[Block], spread: tuple[float, ...] = (0.25, 0.5, 0.25)) -> dict[tuple[str, ...], float]:
    """For each tag path: mean text length times mean punctuation of its blocks, each smoothed in page order."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        count[b.path] += 1
    ratios = [(length[b.path] / count[b.path], (1 + marks[b.path]) / count[b.path]) for b in blocks]
    half, fused = len(spread) // 2, defaultdict(float)
    for i, block in enumerate(blocks):
        near = [(w, ratios[i + k - half]) for k, w in enumerate(spread) if 0 <= i + k - half < len(ratios)]
        total = sum(w for w, _ in near)
        fused[block.path] += sum(w * r[0] for w, r in near) * sum(w * r[1] for w, r in near) / total ** 2 / count[block.path]
    return fused


def without_teasers(blocks: list[Block], articles: set[int]) -> list[Block]:
    """Leaves out article elements that only lead to other pages: they open with a link and are less than half as long as the
    longest article, which neither holds them nor lies in them."""
    size, opening = defaultdict(int), {}
    for b in blocks:
        for element in articles & {*b.within}:
            size[element] += len(b.text)
            opening.setdefault(element, b)
    if len(size) < 2:
        return blocks
    lead = max(size, key=lambda e: (size[e], e))
    kin = {lead, *(e for b in blocks if lead in b.within for e in b.within)}
    teasers = {e for e in size if e not in kin and 2 * size[e] < size[lead] and opening[e].linked >= 0.8}
    return [b for b in blocks if not teasers & {*b.within}]


def main_text(page: str | None, threshold: float = 0.1) -> str:
    """The article's blocks in page order, two newlines between them; an empty string if there is none.

    The article is each article or main element with a content path; on pages that mark none, it is the smallest
    element with all content, and the text around it up to the next link that is no heading above it.
    """
    blocks = without_teasers(*text_blocks(page or ""))
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    if not blocks:
        return ""
    scores = path_scores(blocks)
    least = threshold * max(scores.values())
    content = [b for b in blocks if scores[b.path] >= least]
    if blocks[0].article:
        chosen = {b.article for b in content}
        blocks = [b for b in blocks if b.article in chosen]
    else:
        element = max(set.intersection(*({0, *b.within[:-1]} for b in content)))
        held = [k for k, b in enumerate(blocks) if element in (0, *b.within)]
        first, last = held[0], held[-1]
        while first and (blocks[first - 1].linked < 0.8 or HEADINGS & {*blocks[first - 1].path}):
            first -= 1
        while last + 1 < len(blocks) and blocks[last + 1].linked < 0.8:
            last += 1
        blocks = blocks[first:last + 1]
    return "\n\n".join(b.text for b in blocks)


def extract_main_text(page: Column, threshold: float = 0.1) -> Column:
    """Main text of an HTML column, as a string column.

    A null or empty page, and one without text outside boilerplate, gives an empty string.  Pages are handled one
    by one, so repeated rows and other columns don't matter.  Markup cut off in the middle ends with the page.
    """
    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(p.as_py(), threshold) for p in batch], pa.string())

    return extract(page)
