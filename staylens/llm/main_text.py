"""The main text of web pages by tag-path ratios.

The text of a page is gathered by tag path, from the root to the block that
holds it. Article paragraphs share one path and hold long, punctuated text;
menus, notices and buttons stand on paths with short text and few marks. Each
path gets a ratio of text length and one of punctuation per block. The ratios
are smoothed over paths with the same parent, so that a short heading is
judged with the paragraphs beside it, fused into one value and compared with
the best path of the page. Whatever lies in the element that holds all chosen
paths belongs to the article, unless its tags or names say otherwise. So does
the headline above that element, with what stands between them.

Paths are kept as a tree and every sum runs over it once, so the time grows with
the length of a page and not with the depth of its elements.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
OPEN_QUOTE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*')|=\s*([\"'])")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
SPACES = re.compile(r"\s+")
MARKS = re.compile(r"[.,;:!?。，、！？；：]")
# Elements whose content is no text of the page, up to their end tag.
RAW = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in "script style noscript template textarea svg iframe title".split()}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr img br".split()
)
# Elements whose start tag ends an open element of the second set.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
CONTROLS = frozenset("button select option".split())
NOT_ARTICLE_TAGS = CONTROLS | frozenset("nav footer aside menu".split())
# Side matter too, but some sites wrap the whole page in one, and a head may lack its end tag.
WRAPPING_TAGS = frozenset("form fieldset dialog head header".split())
# A class, id or role names side matter if all of its words are in these lists, one in the first two.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer form masthead menu"
    " modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
HEADER_NAMES = frozenset("header".split())
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box buttons container content global group inner item items left links list main outer page"
    " posts right section site stories the thread top wrap wrapper".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
KEPT_SHARE_OF_BEST = 0.25
# An element around this share of the page's text, comments aside, wraps the article, whatever its tag or names say.
MAIN_SHARE = 0.5
# Outside an article or main element, blocks with this share of linked text are menus.
LINKED_SHARE = 0.8


def markup(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """The text before each tag, the tag in lower case (empty for comments), whether it is an end tag, and its attributes."""
    at, gone = 0, set()  # gone: quotes that don't come again
    while (start := html.find("<", at)) >= 0:
        before, found = html[at:start], TAG.match(html, start)
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            yield before, "", False, ""
            at = len(html) if end < 0 else end + 3
            continue
        end = html.find(">", start)
        if end < 0:  # no tag can end any more
            break
        if not found:
            declaration = html[start + 1 : start + 2] in ("!", "?")
            yield (before if declaration else before + "<"), "", False, ""
            at = end + 1 if declaration else start + 1
            continue
        checked = found.end()
        while html.find("=", checked, end) >= 0 and (opened := next((m for m in OPEN_QUOTE.finditer(html, checked, end) if m[1]), None)) and opened[1] not in gone:
            close = html.find(opened[1], end)
            after = html.find(">", close) if close >= 0 else -1
            if after < 0:
                gone.update(opened[1] if close < 0 else ())
                break
            checked, end = close + 1, after
        tag, attributes = found[2].lower(), html[found.end() : end]
        at = end + 1
        if not found[1] and tag in RAW:
            closed = RAW[tag].search(html, at)
            at = closed.end() if closed else len(html)
            tag = ""
        yield before, tag, bool(found[1]), attributes
    yield html[at:], "", False, ""


class Page:
    """The blocks of a page and the tree of their tag paths.

    Node 0 is the page; ``parent``, ``tag`` and ``names`` describe the others,
    each after its parent. ``blocks`` has (node, text, characters in links).
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.names = [0], [""], [("", "")]
        self.blocks: list[tuple[int, str, int]] = []
        known: dict[tuple[int, str, tuple[str, str]], int] = {}
        stack = [0]
        places: dict[str, list[int]] = defaultdict(list)  # where each tag is open in the stack
        parts: list[str] = []
        linked, in_link = 0, False

        def flush() -> None:
            nonlocal linked
            text = SPACES.sub(" ", unescape("".join(parts))).strip()
            if text:
                self.blocks.append((stack[-1], text, min(linked, len(text))))
            parts.clear()
            linked = 0

        def close(size: int) -> None:
            flush()
            while len(stack) > size:
                places[self.tag[stack.pop()]].pop()

        for text, tag, closing, attributes in markup(html):
            if text:
                parts.append(text)
                linked += len(text) if in_link else 0
            if not tag:
                continue
            if tag in INLINE:
                in_link = not closing if tag == "a" else in_link
                if tag == "br":
                    parts.append(" ")
                continue
            in_link = False
            if closing:
                close(places[tag][-1] if places[tag] else len(stack))
                continue
            flush()
            if self.tag[stack[-1]] == "p":
                close(len(stack) - 1)
            while self.tag[stack[-1]] in ENDS.get(tag, ()):
                close(len(stack) - 1)
            if tag in VOID or attributes.endswith("/"):
                continue
            names = ("", "")
            if attributes:
                named: dict[str, str] = {}
                for kind, value in NAMES.findall(attributes):
                    named.setdefault(kind.lower(), value.strip("\"'").lower())
                names = (f"{named.get('class', '')} {named.get('role', '')}".strip(), named.get("id", ""))
            entry = (stack[-1], tag, names)
            if entry not in known:
                known[entry] = len(self.tag)
                for column, value in zip((self.parent, self.tag, self.names), entry, strict=True):
                    column.append(value)
            places[tag].append(len(stack))
            stack.append(known[entry])
        flush()

    def text_inside(self, counted: list[bool]) -> list[int]:
        """Characters below each node, of the blocks on ``counted`` nodes."""
        inside = [0] * len(self.tag)
        for node, text, _ in self.blocks:
            inside[node] += len(text) if counted[node] else 0
        for node in range(len(inside) - 1, 0, -1):
            inside[self.parent[node]] += inside[node]
        return inside

    def below(self, own: list[bool]) -> list[bool]:
        """Whether each node or one above it is in ``own``."""
        out = list(own)
        for node in range(1, len(out)):
            out[node] = own[node] or out[self.parent[node]]
        return out


def says(names: tuple[str, str], tag: str, words: frozenset[str]) -> bool:
    """Whether a class, role or id consists of ``words`` and neutral ones.

    Ids of headings and sections are made from their titles, so they only tell comments.
    """
    if names == ("", ""):
        return False
    classes, own_id = names
    chosen = classes.split()
    if own_id and tag not in HEADINGS and (tag != "section" or words is COMMENT_NAMES):
        chosen.append(own_id)
    for name in chosen:
        parts = {w for w in re.split(r"[^a-z]+", name) if w}
        if parts & words and parts <= words | NOT_ARTICLE_NAMES | COMMENT_NAMES | HEADER_NAMES | NEUTRAL_NAMES:
            return True
    return False


def side_matter(page: Page) -> list[bool]:
    """Whether each node is, by its tag or names or those above it, no part of an article."""
    nodes = range(len(page.tag))
    controls = page.below([t in CONTROLS for t in page.tag])
    headlines = page.text_inside([t == "h1" for t in page.tag])
    comments = page.below([says(page.names[i], page.tag[i], COMMENT_NAMES) and not headlines[i] for i in nodes])
    inside = page.text_inside([not (a or b) for a, b in zip(controls, comments, strict=True)])
    in_article = page.below([t in ("article", "main") for t in page.tag])
    side = []
    for i in nodes:
        tag, names = page.tag[i], page.names[i]
        header = not in_article[i] and (tag == "header" or says(names, tag, HEADER_NAMES))
        doubtful = header or tag in WRAPPING_TAGS - {"header"} or says(names, tag, NOT_ARTICLE_NAMES)
        side.append(comments[i] or tag in NOT_ARTICLE_TAGS or (doubtful and inside[i] < MAIN_SHARE * inside[0]))
    return page.below(side)


def article_node(page: Page, chosen: list[int]) -> int:
    """The innermost node around all chosen ones, or the article or main element around that."""
    if len(chosen) == 1:
        root = page.parent[chosen[0]]
    else:
        held = [0] * len(page.tag)
        for node in chosen:
            held[node] = 1
        for node in range(len(held) - 1, 0, -1):
            held[page.parent[node]] += held[node]
        root = max(node for node, n in enumerate(held) if n == len(chosen))  # the later of two such nodes is below the other
    above = [root]
    while above[-1]:
        above.append(page.parent[above[-1]])
    for tag in ("article", "main"):
        outermost = [node for node in above if page.tag[node] == tag]
        if outermost:
            return outermost[-1]
    return root


def headline_start(page: Page, usable: list[tuple[int, str, int]], first: int) -> tuple[set[int], int]:
    """The headings above block ``first`` in the page's outline, and where the text under the nearest one begins.

    A heading covers what follows until the next one of its own or a higher rank.
    """
    none = len(HEADINGS)
    ranks = [none]
    for node in range(1, len(page.tag)):
        own = HEADINGS.index(page.tag[node]) if page.tag[node] in HEADINGS else none
        ranks.append(min(own, ranks[page.parent[node]]))
    lowest = ranks[usable[first][0]]
    above = []
    for i in range(first - 1, -1, -1):
        if ranks[usable[i][0]] < lowest:
            lowest = ranks[usable[i][0]]
            above.append(i)
    return set(above), above[0] if above else first


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty for a null page or one without text."""
    page = Page(html or "")
    side = side_matter(page)
    usable = [b for b in page.blocks if not side[b[0]]]
    # Length, marks, links and number of blocks by path.
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for node, text, links in usable:
        for i, n in enumerate((len(text), len(MARKS.findall(text)), links, 1)):
            sums[node][i] += n
    if not sums:
        return ""
    family: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for node, (length, marks, links, n) in sums.items():
        ratio = (length - links) / n * (0.2 + marks / n)
        family[page.parent[node]][0] += ratio * length
        family[page.parent[node]][1] += length
    fused = {node: family[page.parent[node]][0] / family[page.parent[node]][1] for node in sums}
    best = max(fused.values())
    chosen = {node for node, value in fused.items() if value >= KEPT_SHARE_OF_BEST * best}
    root = article_node(page, list(chosen))
    within = page.below([node == root for node in range(len(page.tag))])
    named = page.tag[root] in ("article", "main")
    first = next(i for i, (node, _, _) in enumerate(usable) if within[node])
    headings, start = headline_start(page, usable, first)
    kept = []
    for i, (node, text, links) in enumerate(usable):
        menu = links >= LINKED_SHARE * len(text) and node not in chosen and not (named and within[node])
        if i in headings or ((within[node] or start <= i < first) and not menu):
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Null, empty and text-free pages have an empty text. Repeated rows
    are returned as often as they come.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    texts = pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
