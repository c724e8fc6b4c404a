"""Main text of web pages by scoring the element tree.

Blocks of text pass points for their length and commas to the elements around them,
discounted by the share of link text.  The element with the most points is the article's
container; it is kept together with sibling articles, or else with the headings, paragraphs
and sections beside it that are not mostly links.  Menus, headers,
footers, sidebars, notices, adverts, forms, reader comments and code are left out first.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import session_of

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
    |<[!?/][^>]*+>
    |<[a-z/!?][^<>]*\Z""",
    re.S | re.I | re.X,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NOISE_TAGS = frozenset("head nav footer aside form button menu dialog object".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# words in class and id that mark parts which are not the article
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar widget footer header masthead "
    "comment comments disqus respond replies related recommended share sharing social newsletter subscribe subscription signup login search".split()
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORD = re.compile(r"[a-z0-9]+", re.I)
ARTICLE = frozenset(["article", "main"])
TEXT = frozenset("p pre h1 h2 h3 h4 h5 h6 li blockquote".split())
# a start tag that ends open elements of these kinds
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = frozenset("ul ol dl table article main section div body".split())


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    """True for elements that never hold the article."""
    if tag in NOISE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("body", "html", *ARTICLE) or not attributes:
        return False
    # a heading or paragraph of the article may be named like anything
    by_words = not (in_article and (tag == "header" or tag in TEXT))
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in NOISE_ROLES:
            return True
        if by_words and name in ("class", "id") and not NOISE_WORDS.isdisjoint(WORD.findall(value)):
            return True
    return False


def main_text(page: str) -> str:
    """The article of one page: its blocks in order, joined by one space; empty if there is none.

    Unclosed and misplaced tags are tolerated, and a page cut off in the middle gives the
    text up to there.  Text outside any element counts as a block.
    """
    tags, parents, noise, points = ["#page"], [-1], [False], [0.0]
    # of each element: the block it is in, whether an article or a link is around it, whether it is an article named like a comment or teaser
    block, in_article, in_link, aside = [0], [False], [False], [False]
    stack, is_open = [0], Counter()
    blocks: list[tuple[int, str, int]] = []
    pieces: list[str] = []
    links = 0

    def end_block() -> None:
        nonlocal links
        if pieces:
            raw = "".join(pieces)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                owner = block[stack[-1]]
                blocks.append((owner, text, links))
                score = (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - links / len(text))
                # a paragraph's points go to the elements around it, text elsewhere counts for its own element too
                near = parents[owner] if tags[owner] in TEXT and parents[owner] > 0 else owner
                weight = 1.0
                while near > 0 and weight > 0.2:
                    points[near] += score * weight
                    near, weight = parents[near], weight / 2
            pieces.clear()
        links = 0

    def add_text(text: str) -> None:
        nonlocal links
        if text and not noise[stack[-1]]:
            pieces.append(text)
            if in_link[stack[-1]]:
                links += len(text)

    def close(depth: int) -> None:
        """End all elements from this depth of the stack on."""
        is_open.subtract(tags[n] for n in stack[depth:])
        del stack[depth:]

    at = 0
    for m in TOKEN.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            if tag == "br":
                add_text(" ")
                continue
            end_block()
        if m[2]:
            if is_open[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if tags[stack[d]] == tag))
            continue
        if tag in VOID:
            continue
        ends = ENDS.get(tag, ())
        if tag not in INLINE and (is_open["p"] > 0 or any(is_open[e] > 0 for e in ends)):
            # a block ends an open paragraph with all that is open in it
            for depth in range(len(stack) - 1, 0, -1):
                name = tags[stack[depth]]
                if name == "p" or name in ends:
                    close(depth)
                elif name in SCOPES:
                    break
        up = stack[-1]
        out = noise[up] or _is_noise(tag, m[4], in_article[up])
        if not m[4].endswith("/") or tag in INLINE or tag in SCOPES:
            tags.append(tag)
            parents.append(up)
            noise.append(out)
            points.append(0.0)
            block.append(block[up] if tag in INLINE else len(tags) - 1)
            in_article.append(in_article[up] or tag in ARTICLE)
            in_link.append(tag == "a" or in_link[up] and tag in INLINE)
            aside.append(tag in ARTICLE and any(n.lower() in ("class", "id") and not NOISE_WORDS.isdisjoint(WORD.findall(v.lower())) for n, v in ATTRIBUTE.findall(m[4])))
            stack.append(len(tags) - 1)
            is_open[tag] += 1
    add_text(page[at:])
    end_block()
    if not blocks:
        return ""
    best = max(range(len(tags)), key=points.__getitem__)
    # an article element wins over its parts
    up = best
    while up > 0:
        if tags[up] in ARTICLE:
            best = up
        up = parents[up]
    beside = {n for n in range(1, len(tags)) if parents[n] == parents[best]}
    if tags[best] in ARTICLE:
        kept = {best} | {n for n in beside if tags[n] == tags[best] and not aside[n]}
    else:
        # the characters and link characters of every element beside the container
        top, chars = [n if n in beside else -1 for n in range(len(tags))], Counter()
        for n in range(1, len(tags)):
            top[n] = n if n in beside else top[parents[n]]
        for n, text, linked in blocks:
            chars[top[n]] += len(text) - 2 * linked
        kept = {best} | {n for n in beside if chars[n] > 0}
    inside = [False] * len(tags)
    for n in range(len(tags)):
        inside[n] = n in kept or n > 0 and inside[parents[n]]
    return " ".join(text for n, text, _ in blocks if inside[n])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        texts = [main_text(h) if h else "" for h in b.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Null and
    empty pages, and pages without an article, give an empty text.
    """
    session_of(pages)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
