"""Main text of web pages by tag-path ratios.

Every block of text belongs to the path of block elements that lead to it.
Paths with much text and punctuation per block are content, paths with little
are furniture. The ratios of a path are smoothed with those of its siblings
and fused into one weight. An ``<article>`` that gathers most of the weight at
every level is the main text. On other pages the weights tell which containers
hold the text. These stay whole, and short parts beside them (a heading, a
list or a closing line in its own section) stay unless they are mostly links.
Elements that never hold article text (menus, forms, scripts, reader comments
and the like) are left out by tag or class on all pages. A class or id does not
hide the element around the article or, on pages that mark none, around most of
the text, nor a chapter whose topic it names: there the weights decide. Reader comments are often longer than the article, so they are hidden
unless nothing else is there.

Defined cases: a null page counts as empty and has an empty text. Markup that
is cut off or never closed is read as far as it goes. Repeated rows get equal
results. Columns besides ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, an element whose content is no markup, or a tag; a quote that
# never ends does not swallow the page, and a self-closed svg has no content.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|title"
    r"|svg(?!(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>))\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WHITE = re.compile(r"[\x20\x09-\x0D]+")
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？]")

TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th tr".split())
CONTAINERS = frozenset(
    "html head body div section article main header footer nav aside form ul ol dl table tbody thead tfoot "
    "figure address fieldset details summary center".split())
EMPTY = frozenset("hr br img input meta link wbr source col area base embed".split())
# Elements that an opening tag of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th".split())
FURNITURE = frozenset("head nav aside footer form fieldset menu button select dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing "
    "sidebar social sponsored subscribe toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments disqus".split())
# Parts of names that tell how an element is laid out, not what it is.
STATES = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_]+[a-z]+|[a-z]+[-_]+(?:open|closed|enabled|disabled)(?![a-z])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Browsers nest elements no deeper than this either; what lies deeper is read as if it were right here.
MOST_STEPS = 512
# A marked article and all elements around it have this share of their parent's weight.
MAIN_SHARE = 0.6
# Names such as "related-work" hide an element only if its blocks weigh less than this share of the text's.
NAMED_SHARE = 0.5
# A container holds text if blocks right in it have this share of the best path's weight.
TEXT_SHARE = 0.1


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links; titles that link to their own page have none


def clean(pieces: list[str]) -> str:
    return WHITE.sub(" ", unescape("".join(pieces))).strip(" ")


class Named(NamedTuple):
    """An element whose class, id or role has a furniture word."""
    parent: int  # number of the one around it, or 0
    comments: bool
    certain: bool  # whether the name alone tells what it is


def is_furniture(tag: str, opened: Counter[str]) -> bool:
    return tag in FURNITURE or tag == "header" and not opened["article"] and not opened["main"]


def furniture_name(tag: str, attributes: str) -> tuple[bool, bool] | None:
    """Whether a furniture name means reader comments and whether it is certain, or None without such a name.

    A name with other words in it may be the topic of a chapter, and so may the id of a section or
    paragraph, which is often made from its heading. Headings have no furniture names.
    """
    if tag in ("html", "body", "article", "main") or tag in HEADINGS or "=" not in attributes:
        return None
    found = comments = certain = False
    for kind, *values in NAMES.findall(attributes):
        for name in STATES.sub(" ", "".join(values).lower()).split():
            words = set(re.findall("[a-z]+", name))
            if words & FURNITURE_NAMES:
                found = True
                comments |= not words.isdisjoint(COMMENT_NAMES)
                certain |= words <= FURNITURE_NAMES and (kind.lower() != "id" or tag != "section" and tag not in TEXT_BLOCKS)
    return (comments, certain or comments) if found else None


def hidden_by_name(named: list[Named], articles: list[int], sizes: Counter[tuple[int, int]], weights: list[list[int]]) -> list[bool]:
    """Whether each of the ``named`` elements is furniture; number 0 stands for the page.

    ``articles`` has the named element around each article, and ``sizes`` the
    characters outside links by named element and article. ``weights`` lists the
    weights of the blocks right in each named element.
    """
    held, lengths = [0] * len(named), [0] * len(articles)
    for (name, article), size in sizes.items():
        held[name] += size
        lengths[article] += size
    outside = held[0]
    comments = [False] * len(named)
    for i in range(1, len(named)):
        comments[i] = named[i].comments or comments[named[i].parent]
    for i in range(len(named) - 1, 0, -1):
        held[named[i].parent] += held[i]
    # Cards of other articles are short beside the text of the page.
    marked = [k for k in range(1, len(articles)) if lengths[k] and (not articles[k] or lengths[k] >= outside)]
    shown = {0}
    if marked:
        i = articles[max(marked, key=lambda k: (not comments[articles[k]], lengths[k]))]
        while i:
            shown.add(i)
            i = named[i].parent
    else:
        shown.update(i for i in range(1, len(named))
                     if 2 * held[i] > held[0] and (not comments[i] or held[i] == held[0]))
    text = [weight for i in shown for weight in weights[i]]
    least = NAMED_SHARE * sum(text) / max(len(text), 1)
    totals, counts = [sum(own) for own in weights], [len(own) for own in weights]
    for i in range(len(named) - 1, 0, -1):
        totals[named[i].parent] += totals[i]
        counts[named[i].parent] += counts[i]
    hidden = [False] * len(named)
    for i in range(1, len(named)):
        furniture = named[i].certain or totals[i] < least * counts[i]
        hidden[i] = hidden[named[i].parent] or i not in shown and furniture
    return hidden


def text_blocks(html: str) -> list[Block]:
    """The text of every block outside furniture, with its path, in page order.

    Containers are numbered within their page, so two of a kind are two paths.
    """
    blocks: list[Block] = []
    tags: list[str] = []
    path: list[str] = []
    opened: Counter[str] = Counter()
    hidden = 0  # depth of the outermost furniture element, or 0
    named = [Named(0, False, True)]
    weights: list[list[int]] = [[]]  # of the blocks right in each named element
    inside = [(0, 0)]  # depth and number of the named elements around
    articles = [0]  # the named element around each outermost article
    places: list[tuple[int, int]] = []  # named element and article of each block
    sizes: Counter[tuple[int, int]] = Counter()
    pieces: list[str] = []
    links: list[str] = []  # those of the pieces that are inside links
    in_link = False

    def close_block() -> None:
        text = clean(pieces)
        if text and not hidden:
            linked = len(clean(links)) if links and not opened["h1"] and not opened["h2"] else 0
            blocks.append(Block(tuple(path[:MOST_STEPS]), text, linked))
            places.append((inside[-1][1], len(articles) - 1 if opened["article"] else 0))
            sizes[places[-1]] += max(len(text) - linked, 0)
            weights[inside[-1][1]].append(max(len(text) - linked, 0) * (1 + len(PUNCTUATION.findall(text))))
        pieces.clear()
        links.clear()

    at = 0
    for mark in MARKUP.finditer(html):
        pieces.append(html[at:mark.start()])
        if in_link:
            links.append(pieces[-1])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"] and "href" in mark["attributes"].lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in TEXT_BLOCKS and tag not in CONTAINERS and tag not in FURNITURE and tag != "hr":
            continue
        close_block()
        if tag in EMPTY:
            continue
        if opened[tag] and (mark["end"] or tag in SELF_ENDING):
            # A text block is not looked for outside the container around it.
            depth = len(tags) - 1
            while tags[depth] != tag and not (tag in TEXT_BLOCKS and tags[depth] in CONTAINERS):
                depth -= 1
            if tags[depth] == tag:
                opened.subtract(tags[depth:])
                del tags[depth:], path[depth:]
            if len(path) < hidden:
                hidden = 0
            while len(path) < inside[-1][0]:
                inside.pop()
        if not mark["end"]:
            if not hidden and is_furniture(tag, opened):
                hidden = len(path) + 1
            if not hidden and (name := furniture_name(tag, mark["attributes"])):
                named.append(Named(inside[-1][1], *name))
                weights.append([])
                inside.append((len(path) + 1, len(named) - 1))
            if tag == "article" and not opened[tag]:
                articles.append(inside[-1][1])
            opened[tag] += 1
            tags.append(tag)
            path.append(tag if tag in TEXT_BLOCKS else f"{tag}#{mark.start()}")
    pieces.append(html[at:])
    if in_link:
        links.append(pieces[-1])
    close_block()
    gone = hidden_by_name(named, articles, sizes, weights)
    return [block for block, (name, _) in zip(blocks, places, strict=True) if not gone[name]]


def path_weights(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Weight per block of every path: its smoothed text and punctuation ratios, fused."""
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text, _ in blocks:
        for key in (path, (*path[:-1], "*")):
            total = sums[key]
            total[0] += 1
            total[1] += len(text)
            total[2] += len(PUNCTUATION.findall(text))
    smooth = lambda path, k: (sums[path][k] / sums[path][0] + sums[(*path[:-1], "*")][k] / sums[(*path[:-1], "*")][0]) / 2
    return {path: smooth(path, 1) * (1 + smooth(path, 2)) for path in {block.path for block in blocks}}


def is_article(path: tuple[str, ...]) -> bool:
    return bool(path) and path[-1].startswith("article#")


def content_blocks(blocks: list[Block], weights: dict[tuple[str, ...], float]) -> list[Block]:
    """The blocks that are content on a page without a main ``<article>``.

    A container with text right in it stays whole. What lies beside such
    containers stays or goes by the largest element without text of that weight.
    """
    least = TEXT_SHARE * max(weights.values(), default=0)
    homes = {path: path[:max((k for k, step in enumerate(path, 1) if "#" in step), default=0)] for path in weights}
    whole = {homes[path] for path, weight in weights.items() if weight >= least}
    around = {home[:depth] for home in whole for depth in range(len(home) + 1)}

    def part_of(home: tuple[str, ...]) -> tuple[str, ...] | None:
        """The element that decides about the blocks right in ``home``, or None if they stay."""
        for depth in range(len(home) + 1):
            if home[:depth] in whole or is_article(home[:depth]):
                return None
            if home[:depth] not in around:
                return home[:depth]
        return home

    parts = {path: part_of(home) for path, home in homes.items()}
    unlinked: Counter[tuple[str, ...] | None] = Counter()
    for path, text, linked in blocks:
        unlinked[parts[path]] += len(text) - 2 * linked
    return [block for block in blocks if parts[block.path] is None or unlinked[parts[block.path]] >= 0]


def main_text(html: str | None) -> str:
    """Blocks of the article in page order, one per line."""
    blocks = text_blocks(html or "")
    weights = path_weights(blocks)
    gathered: dict[tuple[str, ...], float] = defaultdict(float)
    for path, _, _ in blocks:
        for depth in range(len(path) + 1):
            gathered[path[:depth]] += weights[path]
    children = defaultdict(list)
    for path in gathered:
        if path and "#" in path[-1]:
            children[path[:-1]].append(path)
    article: tuple[str, ...] = ()
    while children[article] and not is_article(article):
        best = max(children[article], key=gathered.__getitem__)
        if gathered[best] < MAIN_SHARE * gathered[article]:
            break
        article = best
    if is_article(article):
        blocks = [block for block in blocks if block.path[:len(article)] == article]
    else:
        blocks = content_blocks(blocks, weights)
    return "\n".join(block.text for block in blocks)


def extract_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars: one row per row of ``pages``."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
