"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to their ancestors, halved
per level and discounted by the share of link text.  If the element with the most
points lies in an <article> or <main>, that is the container, and siblings that read
like part of the article are kept with it.  Otherwise the container is the smallest
element around it that holds all titles and paragraphs, and all its text is kept.  Menus, headers, footers, sidebars, notices, adverts, forms
and reader comments are cut off before scoring.  A part that only its name marks as
such stays if it holds a title or most of the page's paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.sources.tables import read_table

# A quote that is still open after 4096 characters is taken as a stray one, so that many of them cost little.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]++|"[^"]{0,4096}+"|'[^']{0,4096}+')*+|[^>]*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z][\w-]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
HIDDEN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
#: Those of them whose content is markup: without an end tag, only the tag itself is skipped.
RAW_MARKUP = frozenset("noscript template svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: Elements that are never part of an article's text.
DROPPED = frozenset("nav footer aside head button select menu dialog header object video audio canvas".split())
#: Words in class, id or role that mark such parts.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                          "consent contentinfo cookie cookies disqus dialog footer gdpr login masthead menu modal nav navbar "
                          "navigation newsletter notice notices pagination popup promo promotion related replies respond "
                          "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that mark what readers wrote, which can be longer than the article.
READERS_NAMES = frozenset("comment comments disqus replies respond".split())
#: Forms that tell how a part is laid out, not what it is.
LAYOUT = re.compile(r"\b(?:has|with|without|no)(?:[-_]+[a-z]+)+")
#: An opening tag of the first kind ends an open element of the second, unless a boundary lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDARIES = frozenset("article blockquote body div dl main ol section table td th ul li".split())
SCORED_FROM = 25
#: Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512


class Element:
    """An element of the page: its texts are kept in page order by the page, not by the element."""

    __slots__ = ("tag", "parent", "dropped", "names", "titled", "points", "chars", "linked", "links")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.names, self.titled = tag, parent, dropped, names, False
        self.points, self.chars, self.linked, self.links = 0.0, 0, 0, 0

    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def lineage(self) -> list[Element]:
        found, at = [], self
        while at:
            found.append(at)
            at = at.parent
        return found


def marked_as_dropped(tag: str, attributes: str, in_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is dropped in any case, and the names that mark it as a part to drop."""
    if tag in DROPPED:
        return not (tag == "header" and in_article), frozenset()
    names = frozenset({"form"} if tag == "form" else ())  # some pages lie in one form as a whole
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN.search(value):
            return True, names
        if name in ("class", "id", "role") and tag not in ("html", "body", "main"):
            words = re.findall(r"[a-z]+", LAYOUT.sub(" ", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower()))
            names |= DROPPED_NAMES.intersection(words)
            if words in (["header"], ["site", "header"], ["page", "header"]):
                names |= {"header"}
    return tag in INLINE and bool(names), names


def without_marked_parts(blocks: list[tuple[str, Element, int]]) -> list[tuple[str, Element]]:
    """Leave out what stands in parts marked by name, unless they hold a title or most paragraphs; measure the elements."""
    lines, held, total = [owner.lineage() for _, owner, _ in blocks], Counter(), 0
    for (text, _, linked), line in zip(blocks, lines, strict=True):
        if len(text) >= SCORED_FROM and linked < len(text) / 2 and all(READERS_NAMES.isdisjoint(e.names) for e in line):
            total += len(text)
            for e in line:
                if e.names:
                    held[id(e)] += len(text)
    kept = []
    for (text, owner, linked), line in zip(blocks, lines, strict=True):
        if all(not e.names or e.titled or held[id(e)] > total / 2 for e in line):
            kept.append((text, owner))
            for e in line:
                e.chars += len(text)
                e.linked += min(linked, len(text))
    return kept


def read_blocks(html: str) -> list[tuple[str, Element]]:
    """The text blocks of a page in page order, each with its innermost block element."""
    root = Element("html", None, False)
    stack, blocks, words, linked, skipped = [root], [], [], 0, Counter()

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            owner = next(e for e in reversed(stack) if e.tag not in INLINE)
            blocks.append((text, owner, linked))
        words.clear()
        linked = 0

    def add(data: str) -> None:
        nonlocal linked
        if data and not stack[-1].dropped:
            data = unescape(data)
            words.append(data)
            if any(e.tag == "a" for e in stack):
                linked += len(data.strip())

    at, size, unclosed = 0, len(html), set()
    while at < size:
        m = TAG.search(html, at)
        add(html[at:m.start() if m else size])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if tag in RAW and not closing:
            if not (tag == "svg" and m[0].endswith("/>")) and tag not in unclosed:
                end = re.compile(f"</{tag}", re.I).search(html, at)
                if not end and tag in RAW_MARKUP:
                    unclosed.add(tag)
                else:
                    at = end.start() if end else size
            continue
        if tag == "br" or tag in VOID:
            words.append(" " if tag in ("br", "hr", "img") else "")
            if tag == "hr":
                flush()
            continue
        block = tag not in INLINE
        if block:
            flush()
        if closing and skipped[tag]:
            skipped[tag] -= 1
            continue
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if not block and stack[i].tag not in INLINE:
                    break  # a stray end of an inline element does not end blocks
            continue
        if block:
            ends = ENDS.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends | {"p"}:
                    del stack[i:]
                    if tag != "tr":
                        break
                elif i < len(stack) and stack[i].tag in BOUNDARIES:
                    break
        if len(stack) >= DEEPEST:
            skipped[tag] += 1
            continue
        dropped, names = marked_as_dropped(tag, m[3].strip(), any(e.tag in ("article", "main") for e in stack))
        element = Element(tag, stack[-1], dropped or stack[-1].dropped, names)
        if tag in ("h1", "main") and not element.dropped:
            for e in [*stack, element]:
                e.titled = True
        if tag == "a":
            for e in stack:
                e.links += 1
        stack.append(element)
    flush()
    return without_marked_parts(blocks)


def main_text(html: str | None) -> str:
    """Text of the article of a page, one line per block; empty if the page has none."""
    blocks = read_blocks(html or "")
    for text, owner in blocks:
        if len(text) >= SCORED_FROM:
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - owner.link_share())
            for level, e in enumerate(owner.lineage()[1:] or [owner]):
                e.points += points / 2 ** level
    scored = {id(e): e for _, owner in blocks for e in owner.lineage()}
    if not scored:
        return ""
    best = max(scored.values(), key=lambda e: e.points * (1 - e.link_share()))
    if not best.points:
        best = blocks[0][1].lineage()[-1]
    articles = [e for e in best.lineage() if e.tag in ("article", "main")]
    if articles:
        best = articles[0]
    else:
        lines = [owner.lineage() for text, owner in blocks if len(text) >= SCORED_FROM and owner.link_share() < 0.5 or owner.tag == "h1"]
        held = Counter(id(e) for line in lines for e in line)
        best = next(e for e in best.lineage() if held[id(e)] == len(lines))

    def part_of_article(e: Element) -> bool:
        if e is best or e.tag in ("h1", "h2"):
            return True
        if e.points >= max(3.0, 0.2 * best.points):
            return e.link_share() < 0.5
        return e.tag in ("p", "pre", "blockquote", "ul", "ol", "table") and e.link_share() < 0.25

    def menu(e: Element) -> bool:
        return e.links >= 3 and e.link_share() > 0.9

    kept = []
    for text, owner in blocks:
        line = owner.lineage()
        if not articles:
            if best not in line:
                continue
            inside = line[:line.index(best)]
        else:
            top = next((e for e in line if e.parent is best.parent), None)
            if top is None or not part_of_article(top):
                continue
            inside = line[:line.index(top)]
        if articles or not any(map(menu, inside)):
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and its length ``n_chars``.

    Null, empty and textless pages give an empty text; repeated rows are read alike; other columns are ignored.
    Pages are read whole, in time proportional to their length.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    texts = pages.select("page_id", "url", extract(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
