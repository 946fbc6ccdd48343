"""The main text of web pages.

A page is cut into flat text blocks. Each block is described by its words and links, those of its neighbours, and the
kind of element that it stands in; a decision tree, trained on a small labelled table, tells text from boilerplate.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cairn.llm.common import read_columns, row_function

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"                                                    # comments
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"   # never text
    r"""|<(/?)([a-z][a-z0-9:-]*)((?>[^<>"']|"[^"]*"|'[^']*'|["'])*+)>"""    # tags
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMING = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"))
# Last words of a class, id or role that name a part of the page around the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disclaimer disqus footer login menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())

# "has-sidebar" or "share-enabled" tells about a page, it doesn't name a part of it; "sidebar-left" and "ad-box" do.
STATES = frozenset("has no not is with without show hide hidden enable enabled disable disabled".split())
PLACES = frozenset("area bar body bottom box col column container content group holder inner item items left link links list main outer "
                   "panel right section slot text title top unit widget wrap wrapper".split())
FEATURES = ("words", "links", "links_before", "links_after", "words_beside", "boilerplate", "article")
LISTED_LINKS = 3             # so many links in one block are a list of their own
# Made-up examples: words, link density, that of the blocks before and after, words of the longer neighbour, whether the
# block stands in a part named as boilerplate, whether it stands in an article; then 1 for text. Links beside links are a
# menu or link list, also in an article; a link among paragraphs belongs to its text.
EXAMPLES = (
    (1, 1.0, 0.0, 1.0, 1, 1, 0, 0), (2, 1.0, 1.0, 1.0, 2, 1, 0, 0), (9, 0.0, 1.0, 0.0, 12, 1, 0, 0), (14, 0.0, 0.0, 0.0, 60, 1, 0, 0),
    (45, 0.0, 0.0, 0.0, 80, 1, 1, 0), (12, 0.1, 0.0, 0.0, 30, 1, 1, 0), (120, 0.0, 0.0, 0.0, 150, 1, 0, 0), (3, 0.0, 0.0, 0.0, 40, 1, 1, 0),
    (2, 0.0, 0.0, 0.0, 3, 0, 1, 1), (1, 0.0, 0.0, 0.0, 50, 0, 1, 1), (8, 0.0, 1.0, 0.0, 40, 0, 1, 1), (60, 0.0, 0.0, 0.0, 40, 0, 1, 1),
    (150, 0.1, 0.0, 0.0, 90, 0, 1, 1), (5, 1.0, 0.0, 0.0, 60, 0, 1, 1), (30, 0.4, 0.0, 0.0, 60, 0, 1, 1), (3, 0.0, 0.0, 1.0, 9, 0, 1, 1),
    (2, 0.0, 1.0, 0.0, 2, 0, 1, 1), (1, 0.0, 1.0, 1.0, 1, 0, 1, 1), (2, 1.0, 1.0, 1.0, 3, 0, 1, 0), (4, 0.9, 0.0, 1.0, 5, 0, 1, 0),
    (1, 1.0, 0.0, 0.0, 1, 0, 1, 1), (3, 0.0, 1.0, 0.0, 0, 0, 1, 1), (6, 0.7, 1.0, 0.0, 6, 0, 1, 1), (3, 1.0, 1.0, 1.0, 20, 0, 1, 0),
    (20, 1.0, 0.9, 0.0, 60, 0, 1, 0), (1, 1.0, 0.0, 0.9, 1, 0, 1, 0), (9, 1.0, 0.7, 0.0, 30, 0, 1, 1), (2, 1.0, 0.0, 0.7, 4, 0, 1, 1),
    (2, 1.0, 0.9, 0.0, 3, 0, 1, 0), (30, 1.0, 0.0, 0.9, 40, 0, 1, 0), (20, 1.0, 0.7, 0.0, 25, 0, 1, 1), (30, 0.7, 0.9, 0.9, 9, 0, 1, 1),
    (1, 1.0, 1.0, 1.0, 1, 0, 0, 0), (3, 1.0, 0.0, 1.0, 4, 0, 0, 0), (6, 0.8, 1.0, 0.0, 20, 0, 0, 0), (4, 1.0, 0.0, 0.0, 30, 0, 0, 0),
    (2, 0.0, 1.0, 1.0, 2, 0, 0, 0), (3, 0.0, 1.0, 0.9, 3, 0, 0, 0), (5, 0.0, 0.9, 1.0, 4, 0, 0, 0), (25, 0.9, 0.0, 0.0, 40, 0, 0, 0),
    (40, 0.0, 0.0, 0.0, 55, 0, 0, 1), (22, 0.1, 0.0, 0.0, 12, 0, 0, 1), (4, 0.0, 0.0, 0.0, 35, 0, 0, 1), (90, 0.0, 1.0, 0.0, 20, 0, 0, 1),
    (2, 0.0, 0.0, 0.0, 70, 0, 0, 1), (7, 0.0, 1.0, 0.0, 80, 0, 0, 1), (35, 0.2, 0.0, 1.0, 28, 0, 0, 1), (12, 0.0, 0.0, 0.2, 18, 0, 0, 1),
    (60, 0.0, 0.0, 0.0, 3, 0, 0, 1), (200, 0.0, 0.0, 0.9, 2, 0, 0, 1), (45, 0.1, 1.0, 0.0, 1, 0, 0, 1), (300, 0.2, 1.0, 1.0, 2, 0, 0, 1),
    (30, 0.0, 0.0, 0.0, 8, 0, 0, 1), (18, 0.0, 1.0, 0.0, 5, 0, 0, 1), (9, 0.0, 0.0, 0.0, 6, 0, 0, 1), (3, 0.0, 0.0, 0.0, 9, 0, 0, 1),
    (50, 0.0, 0.0, 0.0, 3, 1, 0, 0), (90, 0.1, 0.0, 0.0, 60, 1, 0, 0), (30, 0.0, 0.0, 0.0, 30, 1, 0, 0), (25, 0.0, 1.0, 1.0, 2, 1, 0, 0),
    (12, 0.0, 0.0, 0.0, 8, 1, 0, 0), (300, 0.0, 0.0, 0.0, 40, 1, 0, 0), (70, 0.0, 1.0, 0.0, 5, 1, 0, 0), (4, 0.0, 0.0, 0.0, 9, 1, 0, 0),
    (2, 0.0, 1.0, 1.0, 1, 0, 0, 0), (8, 0.0, 1.0, 1.0, 6, 0, 0, 0), (4, 0.0, 0.9, 0.0, 3, 0, 0, 0), (12, 0.8, 0.0, 0.0, 30, 0, 0, 0),
    (2, 0.0, 1.0, 0.0, 6, 0, 0, 1), (2, 0.0, 0.0, 1.0, 50, 0, 0, 1), (3, 0.0, 1.0, 0.0, 12, 0, 0, 1), (5, 0.0, 0.0, 1.0, 9, 0, 0, 1),
    (3, 0.0, 1.0, 1.0, 3, 0, 0, 0), (7, 0.0, 1.0, 1.0, 9, 0, 0, 0), (80, 0.9, 0.0, 0.0, 90, 0, 0, 0), (40, 0.7, 1.0, 0.0, 3, 0, 0, 0),
)


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree ``(feature, limit, below or equal, above)`` with the purest split at each node."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@lru_cache(maxsize=2)
def block_tree(article: bool) -> tuple | int:
    """The tree for blocks inside or outside of an article, where words and links mean different things."""
    table = np.array([e for e in EXAMPLES if e[FEATURES.index("article")] == article], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_text(features: tuple[float, ...]) -> bool:
    node = block_tree(bool(features[-1]))
    while isinstance(node, tuple):
        feature, limit, low, high = node
        node = low if features[feature] <= limit else high
    return bool(node)


def names_boilerplate(name: str) -> bool:
    """Whether a class, id or role such as ``site-footer``, ``adBox`` or ``sidebar-left`` names a part around the article."""
    words = [word for word in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if word]
    while len(words) > 1 and words[-1] in PLACES:
        words.pop()
    return bool(words) and words[-1] in BOILERPLATE_NAMES and STATES.isdisjoint(words)


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    """1 for boilerplate, 2 for an article, 3 for boilerplate unless the article is inside, else 0.

    A header inside an article holds its headline.
    """
    if tag == "form":
        return 3
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return 1
    names = " ".join(a or b or c for a, b, c in _NAMING.findall(attributes)) if attributes else ""
    named = any(map(names_boilerplate, names.split()))
    if tag in ARTICLE:
        return 2 if tag == "main" or not named else 1            # a reader's comment can be an article of its own
    return 3 * named


def text_blocks(page: str) -> list[tuple[str, float, int, int, bool, int]]:
    """Blocks in page order: text, link density, whether in boilerplate, in an article, in a heading, and linked texts.

    An element around ``main``, or around an ``article`` with an ``h1``, holds the page and is no boilerplate, whatever its
    name says.
    """
    blocks, parts = [], []
    linked = links = n_links = 0
    open_elements: list[tuple[str, int, int]] = []       # with the number of blocks before
    at = boilerplate = article = 0

    def close() -> None:
        nonlocal linked, n_links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            heading = any(name in HEADINGS for name, *_ in open_elements)
            blocks.append([text, min(1.0, linked / len(text)), boilerplate, int(article > 0), heading, n_links])
        parts.clear()
        linked = n_links = 0

    def add(piece: str) -> None:
        nonlocal linked, links, n_links
        if piece:
            parts.append(piece)
            if links:
                linked += len(piece.strip())
                if links == 1 and piece.strip():         # the first text of this link
                    n_links, links = n_links + 1, 2

    def open_up() -> None:
        nonlocal boilerplate
        for i, (name, kind, first) in enumerate(open_elements):
            if kind == 3:
                open_elements[i] = name, 0, first
                boilerplate -= 1
                for block in blocks[first:]:
                    block[2] -= 1

    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if found[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if found[2]:
            if any(name == tag for name, *_ in open_elements):
                while True:                              # elements left open end with their parent
                    name, kind, _ = open_elements.pop()
                    boilerplate -= kind in (1, 3)
                    article -= kind == 2
                    if name == tag:
                        break
        elif tag not in VOID and tag not in ("p", "html", "body"):
            kind = _kind(tag, found[4], article > 0)
            if tag == "main" or tag == "h1" and article:
                open_up()
            open_elements.append((tag, kind, len(blocks)))
            boilerplate += kind in (1, 3)
            article += kind == 2
    add(page[at:])
    close()
    return [(text, density, int(around > 0), *rest) for text, density, around, *rest in blocks]


def main_text(page: str | None) -> str:
    """The text blocks of a page, one per line; a null or empty page has none.

    In an article, a link is compared with links of its own kind: a linked headline above a linked author, or a link
    below the site's menu, is no link list.
    """
    blocks = text_blocks(page or "")
    words = [0, *(len(text.split()) for text, *_ in blocks), 0]
    links = [0.0, *(density for _, density, *_ in blocks), 0.0]
    kinds = [None, *(kind for _, _, *kind, _ in blocks), None]
    kept = []
    for i, (text, density, boilerplate, article, _, n_links) in enumerate(blocks, 1):
        before, after = (links[j] if not article or kinds[j] == kinds[i] else 0.0 for j in (i - 1, i + 1))
        if article and n_links >= LISTED_LINKS:
            before = max(before, density)
        if is_text((words[i], density, before, after, max(words[i - 1], words[i + 1]), boilerplate, article)):
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; other columns are not read, repeated rows stay."""
    def work(page: str | None) -> tuple[str, int]:
        text = main_text(page)
        return text, len(text)
    return pages.select("page_id", "url", row_function(work, "text string, n_chars long")("html").alias("t")) \
        .select("page_id", "url", "t.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_columns(spark, tables_dir, "pages", ["page_id", "url", "html"]))
