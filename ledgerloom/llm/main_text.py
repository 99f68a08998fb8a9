"""Main text of web pages by the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags. Words score positive, words in
links negative, and each tag costs something. The contiguous stretch with the
highest sum is the content; one scan from left to right finds it. Menus, forms,
footers and the like count for nothing and are left out.

Markup only hints at the content. Text in an <article> or <main> weighs more;
text in an element named like an advert, a comment or a sidebar weighs less. A
stretch keeps to text with the same hints, so cards don't join a story beside
them, and the stretch with the highest weighted sum wins. Long text thus wins
over short cards in <article> and in spite of a wrapper named "has-sidebar".

The scores are log-odds learned from pages whose markup says where the content
is (an <article> or <main> element): how much more often a kind of word or a tag
occurs inside it than outside. At most MOST_LABELLED pages are read for that.

NULL and empty pages have an empty text. Unclosed elements, comments and tags
end with the page; the time taken is proportional to its length.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import in_blocks

MOST_LABELLED = 2_000

_TAG = re.compile(r"""</?([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"</?([a-zA-Z][a-zA-Z0-9:-]*)([^>]*+)>")
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASSES = re.compile(r"""class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|comments?|disqus|replies|sidebar|"
    r"side|aside|widget|related|recommend\w*|share|sharing|social|menu|nav\w*|breadcrumbs?|pagination|pager|footer|header|masthead|toolbar|login|search|complementary|contentinfo)(?:$|[\s_-])", re.I)

#: Elements whose content is never text, or never the page's own text.
_UNREAD = frozenset(["script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "object", "canvas"])
_SIDE = frozenset(["head", "nav", "footer", "aside", "button", "select", "menu", "dialog", *_UNREAD])
_CONTENT = frozenset(["article", "main"])
_VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
_INLINE = frozenset(["a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
                     "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"])


_TEXT = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "p"])
_TITLE_NAME = re.compile(r"\b(?:entry|post|article|story|content)[_-]header\b", re.I)


def _is_named(name: str, attributes: str) -> bool:
    """Whether an element is named like side matter. A form may hold a whole page, so it is only a hint, too.

    Ids of headings and paragraphs tell their subject; only a whole class name counts there.
    """
    if name == "form":
        return True
    if "=" not in attributes:
        return False
    if name in _TEXT:
        return any(_SIDE_NAME.fullmatch(own) for m in _CLASSES.findall(attributes) for x in m for own in x.split())
    names = " ".join(x for m in _NAMES.findall(attributes) for x in m if x)
    return bool(names and _SIDE_NAME.search(_TITLE_NAME.sub("", names)))


class _Named:
    """The open elements that are named like side matter; an outer one's end also ends those left open in it."""

    def __init__(self) -> None:
        self.open: list[tuple[str, int]] = []
        self.depths: dict[str, list[int]] = {}

    def starts(self, name: str, is_named: bool) -> None:
        if is_named:
            self.depths.setdefault(name, []).append(1)
            self.open.append((name, len(self.depths[name])))
        elif self.depths.get(name):
            self.depths[name][-1] += 1

    def ends(self, name: str) -> None:
        if not self.depths.get(name):
            return
        self.depths[name][-1] -= 1
        if not self.depths[name][-1]:
            last = (name, len(self.depths[name]))
            while True:
                ended = self.open.pop()
                self.depths[ended[0]].pop()
                if ended == last:
                    return


@dataclass
class Block:
    """Text between two block-level tags, with the tags before it.

    named counts the elements around it that are named like side matter.
    """

    tags: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    side: bool = False
    content: bool = False
    named: int = 0
    linked: int = 0

    def text(self) -> str:
        if not self.parts:
            return ""
        joined = "".join(self.parts)
        return " ".join((html.unescape(joined) if "&" in joined else joined).split())


def _n_words(text: str) -> int:
    return text.count(" ") + 1 if text else 0


def _next_tag(page: str, at: int) -> re.Match[str] | None:
    return _TAG.match(page, at) or _PLAIN_TAG.match(page, at)


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order."""
    blocks, at, side, depth, content, links, around = [Block()], 0, "", 0, 0, 0, _Named()

    def add(text: str) -> None:
        if text:
            if (blocks[-1].side, blocks[-1].content, blocks[-1].named) != (bool(side), content > 0, len(around.open)):
                blocks.append(Block(side=bool(side), content=content > 0, named=len(around.open)))
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text.split()) if links else 0

    while (start := page.find("<", at)) >= 0:
        add(page[at:start])
        if page.startswith(("<!", "<?"), start):
            closing = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(closing, start + 2)
            at = end + len(closing) if end >= 0 else len(page)
            continue
        tag = _next_tag(page, start)
        if tag is None:
            if page.find(">", start) < 0 and re.match("</?[a-zA-Z]", page[start:start + 3]):
                at = len(page)
                break
            add("<")
            at = start + 1
            continue
        at, name, closes = tag.end(), tag[1].lower(), page[start + 1] == "/"
        if name in _UNREAD and not closes and not tag[2].endswith("/"):
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
            end_tag = _next_tag(page, at)
            at = end_tag.end() if end_tag else len(page)
            continue
        if name in _CONTENT:
            content = max(0, content + (-1 if closes else 1))
            if not closes and depth and side in ("head", "header"):
                side, depth = "", 0
        if depth:
            depth += (name == side) * (-1 if closes else 1)
            side = side if depth else ""
        elif not closes and (name in _SIDE or name == "header" and not content):
            side, depth = name, 1
        if closes:
            around.ends(name)
        elif name not in _VOID and name not in ("html", "body"):
            around.starts(name, _is_named(name, tag[2]))
        if name == "a":
            links = 0 if closes else 1
        if name not in _INLINE:
            blocks.append(Block(side=bool(side), content=content > 0, named=len(around.open)))
        elif name == "br":
            add(" ")
        blocks[-1].tags.append(name)
    else:
        add(page[at:])
    return blocks


@dataclass(frozen=True)
class Scores:
    """What a word of each kind adds and what each tag costs.

    A stretch in marked content weighs `marked` times its sum, and `named` times
    for each element around it that is named like side matter.
    """

    word: float = 1.0
    linked: float = -1.0
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = -0.1
    marked: float = 1.5
    named: float = 0.2

    @classmethod
    def learned(cls, pages: list[str]) -> Scores:
        """Log-odds of being inside the marked content; words stay positive, the rest negative."""
        inside, outside, agree = Counter(), Counter(), 0
        for page in pages:
            balance = 0
            for block in blocks_of(page):
                into = inside if block.content else outside
                n = _n_words(block.text())
                if block.side:
                    continue
                balance += (n - block.linked) * (1 if block.content else -1)
                if block.named:
                    into["named"] += n
                    continue
                into["word"] += n - block.linked
                into["linked"] += block.linked
                into.update(f"<{name}" for name in block.tags)
            agree += balance > 0
        if not inside["word"]:
            return cls()
        odds = {kind: math.log((inside[kind] + 1) / (outside[kind] + 1)) for kind in {*inside, *outside, "word", "linked"}}
        # The two tags around a paragraph must cost less than its only word.
        return cls(min(max(odds["word"], 1.0), 3.0), max(min(odds["linked"], -0.5), -3.0),
                   {kind[1:]: min(max(value, -2.0) / 8, -0.05) for kind, value in odds.items() if kind[0] == "<"},
                   marked=min(max(math.log((agree + 1) / (len(pages) - agree + 1)), 1.0), 2.0),
                   named=min(max((inside["named"] + 1) / (inside["named"] + outside["named"] + 5), 0.1), 0.5))

    def of(self, block: Block, words: int) -> tuple[float, float]:
        """The score of the tags before a block, and of its words."""
        cost = sum(self.tags.get(name, self.other_tag) for name in block.tags)
        linked = min(block.linked, words)
        return cost, (words - linked) * self.word + linked * self.linked


def _best_stretch(blocks: list[Block], texts: list[str], scores: Scores) -> tuple[float, list[str]]:
    """The highest sum of any stretch of the blocks, and the stretch's texts."""
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    for i, (block, text) in enumerate(zip(blocks, texts, strict=True)):
        cost, gain = scores.of(block, _n_words(text))
        if total + cost <= 0:
            total, start = 0.0, i
        else:
            total += cost
        total += gain
        if total > best:
            best, span = total, (start, i + 1)
        if total < 0:
            total, start = 0.0, i + 1
    return best, [t for t in texts[slice(*span)] if t]


def extracted(page: str | None, scores: Scores) -> str:
    """The main text: its blocks, joined by two line feeds."""
    places: dict[tuple[bool, int], list[Block]] = {}
    for block in blocks_of(page) if page else []:
        if not block.side:  # left out anyway, so a menu must not part an article
            places.setdefault((block.content, block.named), []).append(block)
    best, chosen = 0.0, []
    for (content, named), blocks in places.items():
        total, texts = _best_stretch(blocks, [b.text() for b in blocks], scores)
        total *= (scores.marked if content else 1.0) * scores.named ** named
        if total > best:
            best, chosen = total, texts
    return "\n\n".join(chosen)


def learned_scores(pages: DataFrame, page: str = "html", page_id: str = "page_id", most: int = MOST_LABELLED) -> Scores:
    """Learns the scores from up to `most` pages, by hash, that mark their content."""
    marked = pages.filter(F.col(page).rlike("(?i)<(article|main)[ >]")).select(F.col(page_id).alias("id"), F.col(page).alias("html"))
    chosen = marked.select("id").orderBy(F.xxhash64("id"), "id").limit(most)
    return Scores.learned([r.html for r in marked.join(chosen.distinct(), "id", "left_semi").select("html").toLocalIterator()])


def main_texts(pages: DataFrame, scores: Scores, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per row: page_id, url, text and n_chars, its code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, "html"):
            texts = [extracted(p, scores) for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    narrow = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))
    return narrow.mapInArrow(run, "page_id long, url string, text string, n_chars long")
