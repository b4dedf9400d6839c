"""The main text of web pages, chosen by how much text and punctuation each tag path carries."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">]++|['"])*+)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand on lines of their own; all others, unknown ones included, are part of a line.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search"
    " section select summary table tbody td tfoot th thead tr ul".split()
)
# Parts that never hold the article, however much text they have.
NEVER = set("nav footer button select option menu head datalist audio video canvas".split())
ASIDE = set("aside form dialog fieldset".split())
# Words in a class, id or role that name a part of the page which is not its article.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice"
    " alert popup modal overlay newsletter subscribe subscription signup login search share sharing social related"
    " recommended trending menu nav navbar navigation breadcrumb breadcrumbs pagination pager sidebar rail widget"
    " footer masthead comment comments feedback disqus replies respond complementary contentinfo top bottom".split()
)
ARTICLE_NAMES = set("article content entry main page post story text".split())
# With one of these words a class says how the page is laid out, as in "has-sidebar".
LAYOUT = set("has with without no is hide show".split())
# What text counts for in a part named like one beside the article, and in one whose name only mentions such a part.
BESIDE, MENTIONED = 0.1, 0.5
# Elements that a new element of the listed kinds ends without an end tag.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
ARTICLE = {"article", "main"}
WHOLE = {"html", "body", *ARTICLE}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Element(NamedTuple):
    """An element: the number of the one around it, and what holds for all text in it."""

    tag: str
    parent: int
    block: str  # tag of the innermost block
    path: int  # number of the tag path from the root
    share: float  # what its text counts for
    article: bool
    heading: bool
    never: bool
    link: bool


class Text(NamedTuple):
    """A piece of text between two tags: the number of its element and of the line it belongs to."""

    text: str
    element: int
    line: int


def name_share(tag: str, attributes: str) -> float:
    """What the text of an element counts for by its class, id and role.

    The last word of a name says what a part is ("cookie-notice"), those before
    it only what it is about ("social-studies").
    """
    share = 1.0
    if tag in WHOLE:
        return share
    for value in _NAMES.findall(attributes):
        for name in value.lower().strip("\"'").split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if not words or words[-1] in ARTICLE_NAMES or LAYOUT & set(words):
                continue
            if words[-1] in ASIDE_NAMES:
                share = BESIDE
            elif ASIDE_NAMES & set(words):
                share = min(share, MENTIONED)
    return share


def parse(page: str) -> tuple[list[Element], list[Text]]:
    """The elements of a page in the order of their start tags, and all texts that may belong to an article."""
    elements = [Element("", 0, "", 0, 1.0, False, False, False, False)]
    texts: list[Text] = []
    paths: dict[tuple[int, str, float], int] = {}
    stack, opened = [0], Counter()
    line = at = 0

    def close() -> str:
        tag = elements[stack.pop()].tag
        opened[tag] -= 1
        return tag

    for m in [*_MARKUP.finditer(page), None]:
        text = page[at : m.start() if m else len(page)]
        if text and not elements[stack[-1]].never:
            texts.append(Text(html.unescape(text), stack[-1], line))
        if not m:
            break
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        block = tag in BLOCKS
        line += block
        if tag in VOID:
            continue
        if m[2]:
            if opened[tag]:
                while close() != tag:
                    pass
            continue
        if block and elements[stack[-1]].block == "p":  # a new block ends an open paragraph
            while close() != "p":
                pass
        if tag in ENDED_BY.get(elements[stack[-1]].tag, ()):
            close()
        over = elements[stack[-1]]
        beside = tag in ASIDE or (tag == "header" and not over.article)
        share = BESIDE if beside else name_share(tag, m[4] or "")
        path = paths.setdefault((over.path, tag if block else "", share), len(paths) + 1) if block or share < 1 else over.path
        elements.append(
            Element(
                tag, stack[-1], tag if block else over.block, path, over.share * share, over.article or tag in ARTICLE,
                over.heading or tag in HEADINGS, over.never or tag in NEVER, over.link or tag == "a",
            )
        )
        stack.append(len(elements) - 1)
        opened[tag] += 1
    return elements, texts


def content_paths(elements: list[Element], texts: list[Text]) -> set[int]:
    """The tag paths that carry the article.

    Per path, text length and punctuation marks are each divided by the number
    of texts; both ratios are smoothed over neighbouring texts, multiplied with
    each other and with what the names of the path's elements make its text
    count for, and kept from a share of their text-weighted mean on.
    """
    filled = [t for t in texts if not t.text.isspace()]
    if not filled:
        return set()
    paths, at = np.unique([elements[t.element].path for t in filled], return_inverse=True)
    lengths = np.array([len(t.text) for t in filled], float)
    marks = np.array([len(_PUNCTUATION.findall(t.text)) for t in filled], float)
    times = np.bincount(at)
    ratios = [(np.bincount(at, v) / times)[at] for v in (lengths, marks + 1)]
    smooth = [np.convolve(np.pad(r, 1, "edge"), [0.25, 0.5, 0.25], "valid") for r in ratios]
    shares = np.array([elements[t.element].share for t in filled])
    fused = np.bincount(at, smooth[0] * smooth[1] * shares) / times
    limit = 0.25 * np.average(fused[at], weights=lengths)
    return set(paths[fused >= limit].tolist())


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    elements, texts = parse(page or "")
    chosen = content_paths(elements, texts)
    held, last = [0] * len(elements), list(range(len(elements)))
    total = in_article = 0
    for t in texts:
        if elements[t.element].path in chosen:
            held[t.element] += len(t.text)
            total += len(t.text)
            in_article += len(t.text) * elements[t.element].article
    for e in range(len(elements) - 1, 0, -1):  # elements are numbered from the outside in
        held[elements[e].parent] += held[e]
        last[elements[e].parent] = max(last[elements[e].parent], last[e])
    # The innermost element with nearly all of the chosen text is the article's: all that is in it belongs to the article.
    around = max((e for e, size in enumerate(held) if size >= 0.9 * total), default=0)
    # Without an element of its own the article shares the page with lists of links.
    shared = elements[around].tag in ("", "html", "body")
    marked = in_article >= 0.5 * total  # an element says where the article is
    # Text that counts for much less than the article's stands beside it.
    least = 0.3 * max((elements[t.element].share for t in texts if elements[t.element].path in chosen), default=1)
    lines: dict[int, list[Text]] = {}
    for t in texts:
        if elements[t.element].share >= least:
            lines.setdefault(t.line, []).append(t)
    out = []
    for parts in lines.values():
        places = [elements[t.element] for t in parts]
        inside = any(around <= t.element <= last[around] for t in parts)
        links = all(e.link or t.text.isspace() for e, t in zip(places, parts))
        wanted = places[0].path in chosen or (inside and (not shared or places[0].heading or not links))
        if total and (any(e.article for e in places) or (wanted and not marked)):
            out.append(" ".join("".join(t.text for t in parts).split()))
    return "\n".join(line for line in out if line)


def main_text_column(page: Column) -> Column:
    """:func:`main_text` of a column of whole pages; null counts as an empty page."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return extract(F.coalesce(page, F.lit("")))
