"""Main text of web pages, by two passes over their blocks.

Blocks in regions that the page marks as something else (a menu, a footer) are left out. Forms and
layout names are weaker marks: a region with most of the page's running text is kept in spite of
them. The first pass decides what it can of the others from their length and their density of stop words
and of links. Inside an article element, which pages use for teasers too, few stop words leave a
block open instead of ruling it out, and so do links if the article has running text. Open and short blocks take the label of their nearest
decided neighbour in the second pass, within their own article element if it has one.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks of so few characters are too short to judge by their words alone.
SHORT_BLOCK = 70
#: Least share of stop words in running text, and most characters inside links.
STOP_DENSITY, LINK_DENSITY = 0.2, 0.5

#: Languages with stop words; in others, length and links decide alone.
LISTED = frozenset(["en", "de", "fr", "es"])
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which will with you "
    "als am auf aus bei das dass dem den der des die ein eine einen einer er es für hat im ist mit nach nicht sich sie "
    "sind so und von vor war wie wird zu zum zur über "
    "au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas pour qui que sa se "
    "ses son sur un une vous "
    "al como con del el ella ellos entre era esta este ha la las lo los más muy no o para pero por se ser si sin su sus "
    "una uno y ya".split())

#: Elements whose text never belongs to an article; a header does if it is the article's own.
BOILERPLATE = frozenset("nav header footer aside button select option menu dialog noscript template".split())
ARTICLE = frozenset(["article", "main"])
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in an element's class, id or role for what is not part of an article.
_BESIDE = re.compile(
    r"(?:\S+[-_])?(?:ads?|advert\w*|sponsor\w*|cookies?|consent|notices?|newsletter|popup|modal)"
    r"|(?:ads?|advert\w*|cookies?|consent)[-_]\S+"
    r"|comments?|replies|respond|disqus\S*|comments?[-_]?(?:area|body|content|form|list|section|thread)", re.I)
#: Names that layouts also give to what surrounds an article.
_LAYOUT = re.compile(
    r"(?:\S+[-_])?(?:banner|breadcrumbs?|footer|menu|nav|navbar|navigation|related|share|sharing|sidebar|social|subscribe)"
    r"|(?:breadcrumbs?|footer|menu|nav|promo|related|share|sidebar|social|subscribe)[-_]\S+"
    r"|promo|widget|complementary|contentinfo", re.I)
#: Beginnings of names that tell what a page has, such as has-sidebar, not what an element is.
_DESCRIBES = re.compile(r"(?:has|with|without|no)[-_]", re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.I | re.S)
_LANGUAGE = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", re.I)
_ADDRESS = re.compile(r"(?:^|\s)href\s*=", re.I)
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    link_share: float
    beside: bool  # in a region marked as boilerplate
    regions: tuple[int, ...]  # the regions around it that are boilerplate unless they hold most of the text
    article: int  # the number of the innermost article element around it, 0 outside


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded."""
    found: list[Block] = []
    stack: list[tuple[str, bool, tuple[int, ...], int]] = []
    pieces: list[str] = []
    linked = articles = regions = 0
    link_depth: int | None = None  # open elements around the link that the text is in

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            found.append(Block(text, min(1.0, linked / len(text)), *(stack[-1][1:] if stack else (False, (), 0))))
        pieces.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(html[at : token.start()])
            linked += token.start() - at if link_depth is not None else 0
        at = token.end()
        name = (token[3] or token[6] or "").lower()
        if not name:
            continue
        closing = bool(token[2] or token[5])
        if name in INLINE:
            if name == "a":  # without an address it is an anchor
                link_depth = len(stack) if not closing and _ADDRESS.search(token[4] or token[7] or "") else None
            continue
        close()
        if name in VOID:
            continue
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            if link_depth is not None and len(stack) < link_depth:
                link_depth = None  # a link that is never closed ends with the element around it
            continue
        if stack and stack[-1][0] == "p" or name in ("li", "dt", "dd", "tr", "td") and stack and stack[-1][0] == name:
            stack.pop()
        beside, around, article = stack[-1][1:] if stack else (False, (), 0)
        marks = " ".join(filter(None, (x for m in _MARKS.findall(token[4] or token[7] or "") for x in m)))
        names = [] if name in ("html", "body") else [mark for mark in marks.split() if not _DESCRIBES.match(mark)]
        if name in BOILERPLATE and not (name == "header" and article) or any(map(_BESIDE.fullmatch, names)):
            beside = True
        elif name == "form" or any(map(_LAYOUT.fullmatch, names)):
            regions += 1
            around = (*around, regions)
        if name in ARTICLE:
            article = articles = articles + 1
        stack.append((name, beside, around, article))
    pieces.append(html[at:])
    close()
    return found


def _stop_words(text: str) -> tuple[int, int]:
    """How many of the words are stop words, and how many words there are."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words), len(words)


def article_blocks(found: list[Block]) -> list[Block]:
    """Leave out the blocks that lie in boilerplate regions."""
    found = [block for block in found if not block.beside]
    text: dict[int, int] = {}
    total = 0
    for block in found:
        if len(block.text) >= SHORT_BLOCK and block.link_share <= LINK_DENSITY:
            total += len(block.text)
            for region in block.regions:
                text[region] = text.get(region, 0) + len(block.text)
    return [block for block in found if all(2 * text.get(region, 0) > total for region in block.regions)]


def _first_labels(found: list[Block], language: str | None) -> list[bool | None]:
    """For each block: main text, boilerplate, or (None) open."""
    labels: list[bool | None] = [False if block.link_share > LINK_DENSITY else None for block in found]
    long = {k: _stop_words(block.text) for k, block in enumerate(found) if labels[k] is None and len(block.text) >= SHORT_BLOCK}
    # Text with few stop words as a whole is in a language that has no list, whatever the page declares.
    listed = (language is None or language in LISTED) and (
        sum(stop for stop, _ in long.values()) >= STOP_DENSITY * sum(n for _, n in long.values()))
    for k, (stop, n) in long.items():
        labels[k] = True if not listed or stop >= STOP_DENSITY * n else None if found[k].article else False
    texts = {found[k].article for k in long if labels[k]} - {0}
    return [None if label is False and block.article in texts else label for label, block in zip(labels, found)]


def main_text(html: str) -> str:
    """The main text's blocks, joined by spaces."""
    found = article_blocks(blocks(html))
    declared = _LANGUAGE.search(html)
    labels = _first_labels(found, declared and declared[1].lower())
    decided = [k for k, label in enumerate(labels) if label is not None]
    by_article: dict[int, list[int]] = {}
    for k in decided:
        by_article.setdefault(found[k].article, []).append(k)
    kept = []
    for k, block in enumerate(found):
        label = labels[k]
        if label is None:  # a tie goes to the main text
            near = block.article and by_article.get(block.article) or decided
            label = labels[min(near, key=lambda d: (abs(d - k), not labels[d]))] if near else True
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every whole page; a null, empty or text-free page gives an empty string.

    Rows and other columns stay as they are; a column that has the name `out` is replaced.
    """

    @F.arrow_udf("string")
    def extracted(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return pages.withColumn(out, extracted(F.col(html)))
