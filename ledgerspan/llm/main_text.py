"""Extracting the main text of web pages as a maximum-scoring subsequence.

A page is read as a sequence of blocks: runs of text between block tags. The
words of a block score +1 each, less a penalty for the tags in force there
(open elements, their class and id names, links), and the tags passed on the
way cost a little. One linear scan (Kadane's) finds the contiguous run of
blocks with the highest sum. Blocks inside it with a high penalty of their own,
such as an advert in the middle of an article, are left out.

Only telling tags have penalties: elements and whole class or id names commonly
used for menus, adverts, notices, forms and comments, and tags with a name that
holds no content on any labelled page. Labelled pages mark their own content
with ``article`` or ``main`` elements; at most ``sample`` different pages, in
hash order of id and address, are used for this. Plain containers and lists are
neutral, since other pages may hold their article in them.

A page that marks most of its text in one element is taken at its word: its
text outside the marks is left out, and inside them only telling elements are.
Names learned from other pages count on pages without such marks, unless they
would take most of the text; such a page uses the names differently.

Scripts, styles and comments are never text. Null or empty html gives an empty
text. Unclosed tags and cut-off pages are read as far as they go. Repeated
rows give repeated results.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 2_000

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!][^<]*\Z"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_CONTENT = {"article", "main"}
_CONTAINERS = _CONTENT | set(
    "body div section nav header footer aside form ul ol dl table blockquote figure fieldset details dialog menu".split()
)
_BLOCKS = _CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody caption figcaption pre hr address summary center".split())
#: Elements, and parts of class and id names, that commonly hold what is not the article; and parts that say nothing.
_OUTSIDE = set("nav footer aside form fieldset menu dialog button label".split())
_OUTSIDE_NAMES = set(
    "nav footer aside form menu button ad ads advert advertisement banner sponsor sponsored promo "
    "cookie cookies consent notice notices alert popup modal newsletter subscribe signup login search sidebar widget "
    "breadcrumb breadcrumbs navbar navigation toolbar pagination share sharing social related recommended comment "
    "comments discussion replies respond disqus copyright legal disclaimer".split()
)
_NEUTRAL_NAMES = set("bar box container inner list left right site top bottom wrap wrapper".split())
#: Pages on which a name must hold no content to be as likely telling as not; the largest loss of one block; the cost of a tag.
_FEW, _MOST, _TAG = 10, 25, 0.1
#: A name with more than so many times the words that are left belongs to the page.
_LEFT = 10


@dataclass
class Block:
    """A run of text with the tags in force and the number of block tags before it.

    ``marked`` is the number of the content element around it, 0 for none;
    ``around`` are the tags outside that element, ``within`` its own and those inside.
    ``above_header`` are the tags around the ``header`` that it is in, if any.
    """

    text: str
    links: int
    around: frozenset[str]
    within: frozenset[str]
    marked: int
    passed: int
    above_header: frozenset[str] | None = None
    words: int = field(init=False)

    def __post_init__(self) -> None:
        self.words = self.text.count(" ") + 1


def _names(tag: str, attributes: str) -> frozenset[str]:
    """The tag, its class and id names, and both together; the names of ``body`` describe the page, not a part of it."""
    found = " ".join("".join(groups) for groups in _NAMES.findall(attributes)) if attributes and tag != "body" else ""
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", found).lower().split()
    return frozenset([tag, *("." + name for name in names), *(f"{tag}.{name}" for name in names)])


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, references decoded and white space made single."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, frozenset[str]]] = []
    leaf: frozenset[str] = frozenset()
    parts: list[str] = []
    links = passed = contents = 0
    in_link = False

    def finish() -> None:
        nonlocal parts, links, passed
        if text := " ".join(html.unescape("".join(parts)).split()):
            sets = [names for _, names in open_elements] + [leaf]
            mark = next((i for i, (name, _) in enumerate(open_elements) if name in _CONTENT), len(sets))
            around, within = (frozenset().union(*part) for part in (sets[:mark], sets[mark:]))
            header = next((i for i, (name, _) in enumerate(open_elements) if name == "header"), None)
            above = None if header is None else frozenset().union(*sets[:header])
            blocks.append(Block(text, links, around, within, contents if within else 0, passed, above))
            passed = 0
        parts, links = [], 0

    for piece in _PIECE.finditer(page if isinstance(page, str) else ""):
        if text := piece["text"]:
            parts.append(text)
            links += len(text.split()) if in_link else 0
            continue
        tag = (piece["tag"] or "").lower()
        if tag == "a":
            in_link = not piece["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            finish()
            passed += 1
            in_link = False
            if tag not in _CONTAINERS:
                leaf = frozenset() if piece["close"] else _names(tag, piece["attributes"])
            elif not piece["close"]:
                leaf = frozenset()
                contents += tag in _CONTENT and not any(name in _CONTENT for name, _ in open_elements)
                open_elements.append((tag, _names(tag, piece["attributes"])))
            elif any(name == tag for name, _ in open_elements):
                leaf = frozenset()
                while open_elements.pop()[0] != tag:
                    pass
    finish()
    return blocks


@lru_cache(10_000)
def _tells(tag: str) -> bool:
    """Whether a tag or name says that it holds no article. All parts of a name have to: ``share-bar`` does, ``share-price`` does not."""
    if not tag.startswith("."):
        return tag in _OUTSIDE
    parts = {part for part in re.split(r"[^a-z]+", tag) if len(part) > 1}
    return bool(parts & _OUTSIDE_NAMES) and parts <= _OUTSIDE_NAMES | _NEUTRAL_NAMES


def _telling(tags: frozenset[str]) -> frozenset[str]:
    return frozenset(filter(_tells, tags))


def _told(blocks: list[Block]) -> list[float]:
    """1 for blocks that a telling element or name is around, else 0.

    A name that would leave next to nothing of a page belongs to the page itself and does not count.
    """
    wrappers = _wrappers(blocks)
    tells = [set(_telling((block.around - wrappers) | block.within)) for block in blocks]
    while True:
        left, held = 0, Counter()
        for block, tags in zip(blocks, tells):
            left += 0 if tags else block.words
            held.update({tag: block.words for tag in tags if tag.startswith(".")})
        name, words = max(held.items(), key=lambda item: (item[1], item[0]), default=("", 0))
        if words <= _LEFT * left:
            return [float(bool(tags)) for tags in tells]
        for tags in tells:
            tags.discard(name)


def _wrappers(blocks: list[Block]) -> frozenset[str]:
    """Tags around all of the marked content, or a form around the whole page: they tell nothing of what they hold."""
    marked = [block.around for block in blocks if block.marked]
    if marked:
        return frozenset.intersection(*marked)
    return frozenset({"form"}).intersection(*(block.around for block in blocks))


def tag_tallies(page: str | None) -> tuple[Counter, Counter]:
    """Tags with names that hold some of the marked content, and that hold none, once each; nothing for a page without marks.

    ``a`` counts the words of links inside and outside the content.
    """
    inside, outside = Counter(), Counter()
    blocks = page_blocks(page)
    if any(block.marked for block in blocks):
        wrappers = _wrappers(blocks)
        for block in blocks:
            tags = (block.around - wrappers) | block.within
            tally = inside if block.marked and not _telling(tags) else outside
            tally.update({tag: 1 for tag in block.around | block.within if "." in tag[1:]} | {"a": block.links})
        links = inside.pop("a", 0), outside.pop("a", 0)
        inside, outside = Counter(inside.keys()), Counter(outside.keys() - inside.keys())
        inside["a"], outside["a"] = links
    return inside, outside


def learn_penalties(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Penalties from 0 to 1 of tags with names never seen to hold content, and of links."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for page in batch["html"]:
                one, other = tag_tallies(page)
                inside.update(one)
                outside.update(other)
            rows = [(tag, inside[tag], outside[tag]) for tag in inside.keys() | outside.keys()]
            yield pd.DataFrame(rows, columns=["tag", "inside", "outside"])

    # Pages are chosen by their keys alone, so no html is moved to choose them.
    keyed = pages.select(F.xxhash64("page_id", "url").alias("key"), "html")
    chosen = keyed.select("key").distinct().orderBy("key").limit(sample)
    sampled = keyed.join(F.broadcast(chosen), "key").select("html")
    tallies = sampled.mapInPandas(tally, "tag string, inside long, outside long")
    counted = tallies.groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
    penalties = {}
    for tag, inside, outside in counted.collect():
        if tag == "a":
            penalties[tag] = outside / (inside + outside + 1)
        elif not inside:
            penalties[tag] = outside / (outside + _FEW)
    return penalties


def _block_penalties(blocks: list[Block], penalties: dict[str, float]) -> list[float]:
    """The worst penalty that holds for each block."""

    def worst(tags: frozenset[str]) -> float:
        return max((penalties.get(tag, 0.0) for tag in tags), default=0.0)

    told = _told(blocks)
    rest = [block for block, penalty in zip(blocks, told) if penalty <= 0.5]
    words, marked = sum(block.words for block in rest), Counter()
    for block in rest:
        marked[block.marked] += block.words if block.marked else 0
    if 2 * max(marked.values(), default=0) > words:
        return [penalty if block.marked else 1.0 for block, penalty in zip(blocks, told)]

    # A header whose surroundings are those of the whole page is the page's own.
    whole_page = frozenset.intersection(*(block.around for block in blocks)) if blocks else frozenset()
    told = [1.0 if block.above_header is not None and block.above_header <= whole_page else penalty for block, penalty in zip(blocks, told)]
    learned = [0.0 if block.marked else worst(frozenset(tag for tag in block.around if "." in tag[1:])) for block in blocks]
    taken = sum(block.words for block, one, other in zip(blocks, told, learned) if one <= 0.5 < other)
    return told if 2 * taken > words else [max(pair) for pair in zip(told, learned)]


def best_region(blocks: list[Block], penalties: dict[str, float], worst: list[float]) -> tuple[int, int]:
    """First and end of the contiguous region with the highest score; (0, 0) if none is positive."""
    best, total, first, region = 0.0, 0.0, 0, (0, 0)
    for i, block in enumerate(blocks):
        # Marked content goes on after an advert in it, and may consist of links.
        linked = 0.0 if block.marked else penalties.get("a", 0.5) * block.links / block.words
        score = max(0.0 if block.marked else -_MOST, block.words * (1 - 2 * max(worst[i], linked)))
        total -= _TAG * block.passed if not block.marked else 0
        if total <= 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, region = total, (first, i + 1)
    return region


def main_blocks(blocks: list[Block], penalties: dict[str, float]) -> list[Block]:
    """The blocks of the best-scoring contiguous region, without those whose tags have a high penalty."""
    worst = _block_penalties(blocks, penalties)
    region = slice(*best_region(blocks, penalties, worst))
    return [block for block, penalty in zip(blocks[region], worst[region]) if penalty <= 0.5]


def extract_main_text(pages: DataFrame, penalties: dict[str, float]) -> DataFrame:
    """Per page: ``page_id``, ``url``, main ``text`` and its length ``n_chars``."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["\n".join(block.text for block in main_blocks(page_blocks(page), penalties)) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
