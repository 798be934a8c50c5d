"""Main text of web pages, found by scoring the page's element tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Possessive, so an unclosed quote or comment costs one pass.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

DEPTH = 512  # of nested elements; deeper ones become siblings, as in browsers
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg object annotation annotation-xml".split())
# Left out without ending the paragraph around them.
UNSEEN = frozenset("script style template svg annotation annotation-xml".split())
FORMULA = frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
INLINE = FORMULA | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements, and words of class, id and role, that hold no article text.
NOT_CONTENT = frozenset("nav footer aside form button select dialog menu head".split())
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments commentlist complementary consent cookie "
    "cookies contentinfo disqus dropdown footer gdpr login menu modal nav navbar navigation newsletter notice notices outbrain overlay pager "
    "pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription taboola toolbar widget widgets".split()
)
# Words that say where or how big a part of the page is. An id of these and the words above names such a
# part; one with other words, as in "search-methods", may name a chapter.
PLACE_WORDS = frozenset(
    "area bar block bottom box col column container content global group header inner item left links list main outer page panel posts primary "
    "right row secondary section site top wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset("html body article main".split())
# What a new element of this kind closes, if it is open.
CLOSES = {t: {t} for t in ("p", "li", "tr", "option")} | {t: {"td", "th"} for t in ("td", "th")} | {t: {"dt", "dd"} for t in ("dt", "dd")}
SCOPE = frozenset("table ul ol dl div section article aside main body blockquote td".split())


@dataclass
class Element:
    tag: str
    parent: int
    dropped: bool
    in_article: bool
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0


@dataclass
class Page:
    """Elements in page order, and each block's text with the element that holds it."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, False, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def above(self, i: int) -> Iterator[int]:
        while i >= 0:
            yield i
            i = self.elements[i].parent


def _no_content(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in NOT_CONTENT or tag == "header" and not in_article:
        return True
    if not attrs or tag in CONTENT:
        return False
    found = {k.lower(): v.strip("\"'").lower() for k, v in reversed(_ATTRIBUTE.findall(attrs))}
    if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
        return True
    names = {k: re.sub(r"\b(has|with|no)[-_]\w+", "", found.get(k, "")) for k in ("class", "role", "id")}
    words = set(re.findall("[a-z0-9]+", f"{names['class']} {names['role']}"))
    own = set(re.findall("[a-z]+", names["id"]))
    if tag not in HEADINGS and own <= NOT_CONTENT_WORDS | PLACE_WORDS:
        words |= own
    return not NOT_CONTENT_WORDS.isdisjoint(words) or ("header" in words and not in_article)


def parse(html: str) -> Page:
    """The page's elements and text blocks. Unclosed elements end where HTML says they do."""
    page = Page()
    elements, stack = page.elements, [0]
    text: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked, links
        if body := " ".join("".join(text).split()):
            holder = next(i for i in reversed(stack) if elements[i].tag not in INLINE)
            page.blocks.append((holder, body))
            for i in page.above(holder):
                elements[i].chars += len(body)
                elements[i].link_chars += min(linked, len(body))
                elements[i].links += links
        text.clear()
        linked = links = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw:
            text.append(unescape(raw))
            if any(elements[i].tag == "a" for i in stack[-4:]):
                linked += len(text[-1].strip())

    while m := _MARKUP.search(html, at):
        say(html[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag not in INLINE and tag not in UNSEEN:
            flush()
        if tag in VOID or tag == "svg" and (m["attrs"] or "").endswith("/"):
            continue
        if m["end"]:
            if tag in {elements[i].tag for i in stack[1:]}:
                while elements[stack.pop()].tag != tag:
                    pass
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        closes = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
        closes = closes | {"p"} if closes else closes
        for depth in range(len(stack) - 1, 0, -1) if closes else ():
            if elements[stack[depth]].tag in closes:
                del stack[depth:]
                break
            if elements[stack[depth]].tag in SCOPE:
                break
        up = elements[stack[-1]]
        links += tag == "a"
        elements.append(
            Element(tag, stack[-1], up.dropped or _no_content(tag, m["attrs"], up.in_article), up.in_article or tag in ("article", "main"))
        )
        if not m["attrs"].endswith("/") and len(stack) < DEPTH:
            stack.append(len(elements) - 1)
    say(html[at:])
    flush()
    return page


def main_text(html: str) -> str:
    """Text blocks of the page's article, one per line.

    If the best container lies in an article or main element, that whole element is the article.
    Otherwise it is the container. Siblings that read like it belong to it too.
    """
    page = parse(html)
    elements = page.elements
    blocks = [(i, text) for i, text in page.blocks if not elements[i].dropped]
    for i, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        # A paragraph passes its points to its container, and ever smaller shares further up.
        container = elements[i].parent if elements[i].tag not in SCOPE and i else i
        for depth, up in enumerate(page.above(container)):
            elements[up].score += points / (1, 2, *range(6, 3 * depth + 3, 3))[depth]

    def worth(i: int) -> float:
        return elements[i].score * (1 - elements[i].link_chars / max(1, elements[i].chars))

    if not blocks:
        return ""
    best = max(range(len(elements)), key=lambda i: (worth(i), -i))
    whole = next((i for i in reversed(list(page.above(best))) if elements[i].tag in ("article", "main")), best)
    siblings = {
        i
        for i, e in enumerate(elements)
        if i == whole
        or whole
        and e.parent == elements[whole].parent
        and (worth(i) >= max(2, 0.2 * worth(best)) or e.tag in ("p", "h1") and 4 * e.link_chars < e.chars)
    }

    def kept(block: int) -> bool:
        menu = False
        for i in page.above(block):
            # Lists of links are menus, except in an article element, where they may be its sources.
            menu = menu and elements[i].tag != "article"
            if i in siblings:
                return not menu
            menu = menu or elements[i].links >= 3 and 2 * elements[i].link_chars > elements[i].chars
        return False

    return "\n".join(text for i, text in blocks if kept(i))


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add each page's main text, from its whole HTML; other columns pass through.

    A missing or empty page, and one without an article, has an empty text. An existing column
    named like `out` is replaced. Repeated rows and missing keys pass through.
    """
    frame = pages.drop(*{out} - {html})
    at = frame.columns.index(html)
    names = [c for c in frame.columns if c != out] + [out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page or "") for page in batch.column(at).to_pylist()], pa.string())
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != out]
            yield pa.record_batch([*columns, texts], names)

    return frame.mapInArrow(run, frame.withColumn(out, F.lit("")).select(names).schema)
