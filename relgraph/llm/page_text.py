"""The main text of web pages, as a minimum cut between content and boilerplate.

A page is a row of text blocks.  A linear classifier gives each block a cost for calling it
content and one for calling it boilerplate; these are the capacities to the two terminals.
Where neither tags nor names tell what a block is, its words do: their odds are fitted on blocks
of other pages whose tags or names tell.
Neighbouring blocks, and blocks of one container, are tied by edges that are stronger the
closer they are in the document tree.  The cheapest cut labels all blocks at once, so a short
paragraph follows the text around it.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.words import row_blocks

_NEVER_SHOWN = set("head script style noscript template iframe object svg math select textarea button datalist canvas audio video".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
_BOILERPLATE_TAGS = set("nav footer aside form menu dialog".split())
_MAIN_TAGS = {"article", "main"}
_HEAD_TAGS = set("head title meta link base style script noscript template".split())
#: Size of a table of word odds.
WORD_PLACES = 1 << 16
#: Words in a class, id or role that mark parts around an article.
_BOILERPLATE_NAMES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright
disqus footer legal login menu modal nav navbar navigation newsletter notice pagination popup promo promotion related recommended replies reply
respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget complementary alert""".split())
#: An article with one of these as a whole class is written by a reader; other names on an article say what it is about.
_BY_READERS = {"comment", "reply"}
#: Elements of running text.  One is boilerplate only if all of its name says so: "cookie-notice", but not "comment-lead".
_TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: In a name such as "has-sidebar" these say what else is on the page, not what the element is.
_ELSEWHERE = {"has", "with", "without", "no"}


@dataclass(frozen=True)
class BlockWeights:
    """Weights of the classifier, in log odds of being content, and of the edges."""

    prior: float = 1.0
    in_main: float = 4.0
    in_boilerplate: float = -9.0
    links: float = -3.0
    per_100_chars: float = 0.5
    neighbour: float = 1.0
    same_container: float = 0.5
    most_by_words: float = 6.0


@dataclass
class _Open:
    """An open element; all values but ``tag`` hold for all it contains.

    ``part`` is the innermost boilerplate part around, ``article`` the outermost article.
    """

    tag: str
    container: int
    depth: int
    odds: float
    in_main: bool
    hidden: bool
    link: bool
    in_article: bool = False
    part: int = 0
    article: int = 0


@dataclass
class _Part:
    """A part of the page that its tag or name calls boilerplate."""

    outer: int
    depth: int
    certain: bool


@dataclass
class _Block:
    container: int
    depth: int
    odds: float
    part: int
    in_main: bool
    boilerplate: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class _Blocks(HTMLParser):
    """Cuts a page into blocks, whatever tags are missing."""

    def __init__(self, weights: BlockWeights) -> None:
        super().__init__(convert_charrefs=True)
        self._weights, self._containers, self.blocks = weights, 0, []
        self._open = [_Open("", 0, 0, weights.prior, False, False, False)]
        self._count: dict[str, int] = {}
        self._new = True
        self._parts = [_Part(0, 0, False)]
        self._articles = [[0, 0]]  # the part around each article and its length; the first stands for free text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in _INLINE
        if tag == "body" or self._open[-1].tag == "head" and tag not in _HEAD_TAGS:
            self.handle_endtag("head")
        if tag in _VOID:
            self._new |= not inline
            self._say(" ")
            return
        if not inline and self._count.get("p"):
            self.handle_endtag("p")
        if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        top, w = self._open[-1], self._weights
        names: set[str] = set()
        for name in (x for k, v in attrs if v and k in ("class", "id", "role") for x in v.split()):
            parts = {x.lower() for x in _PART.findall(name)}
            if not (parts & _ELSEWHERE or tag in _TEXT_TAGS and not parts <= _BOILERPLATE_NAMES):
                names |= parts if tag not in _MAIN_TAGS or top.in_article else {name.lower()} & _BY_READERS
        outer = tag == "header" or "header" in names and not inline
        bad = tag in _BOILERPLATE_TAGS or bool(names & _BOILERPLATE_NAMES) and tag != "body" or outer and not top.in_main
        main = tag in _MAIN_TAGS or "main" in names
        odds = top.odds + (w.in_main if main and not top.in_main else 0)
        part, article = top.part, top.article
        if bad:
            outer = self._parts[part]
            self._parts.append(_Part(part, outer.depth + 1, outer.certain or tag in _BOILERPLATE_TAGS - {"form"}))
            part = len(self._parts) - 1
        elif main and not top.in_main and not self._parts[part].certain:
            self._articles.append([part, 0])
            article = len(self._articles) - 1
        hidden = top.hidden or tag in _NEVER_SHOWN or any(k == "hidden" for k, _ in attrs)
        if not inline:
            self._containers += tag != "p"
            self._new = True
        container = self._containers if not inline and tag != "p" else top.container
        self._open.append(_Open(tag, container, top.depth + (not inline), odds, top.in_main or main, hidden, top.link or tag == "a",
                                top.in_article or tag == "article", part, article))
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        while self._count.get(tag):
            gone = self._open.pop()
            self._count[gone.tag] -= 1
            self._new |= gone.tag not in _INLINE
            if gone.tag == tag:
                return

    def _say(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        top = self._open[-1]
        if top.hidden or self._new and not data.strip():
            return
        if self._new:
            self.blocks.append(_Block(top.container, top.depth, top.odds, top.part, top.in_main))
            self._new = False
        block = self.blocks[-1]
        block.parts.append(data)
        # A whole block may lie in an inline element that says what it is.
        block.odds = min(block.odds, top.odds)
        block.part = max(block.part, top.part, key=lambda x: self._parts[x].depth)
        block.linked += len(data) * top.link
        if top.article or not top.part:
            self._articles[top.article][1] += len(data) * (not top.link)

    def handle_data(self, data: str) -> None:
        self._say(data)

    def close(self) -> None:
        """Lower the odds of blocks in boilerplate; a part that contains the page's article is none."""
        super().close()
        free, *articles = self._articles
        part, length = min(articles, key=lambda a: (self._parts[a[0]].depth, -a[1]), default=free)
        around = set()
        while part and length > free[1]:
            around.add(part)
            part = self._parts[part].outer
        counts = [0]
        for i, one in enumerate(self._parts[1:], 1):
            counts.append(counts[one.outer] + (i not in around))
        for block in self.blocks:
            block.boilerplate = counts[block.part]
            block.odds += self._weights.in_boilerplate * block.boilerplate


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: the labels of least total cost.

    ``gain`` is what a node saves by being with the source, negative if it costs; an edge costs
    its weight if it is cut.  Solved by maximum flow along shortest paths, level by level.
    """
    n, to, room = len(gain), [], []
    source, sink, out = n, n + 1, [[] for _ in range(n + 2)]

    def add(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, g in enumerate(gain):
        add(*((source, i) if g > 0 else (i, sink)), abs(g), 0.0)
    for a, b, weight in edges:
        add(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                first = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                at, path = to[path[first] ^ 1], path[:first]
            while tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[at] + 1:
                    break
                tried[at] += 1
            if tried[at] < len(out[at]):
                path.append(out[at][tried[at]])
                at = to[path[-1]]
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def _blocks(html: str | None, weights: BlockWeights) -> tuple[list[_Block], list[str]]:
    """The blocks of a page that hold text, and their texts."""
    parser = _Blocks(weights)
    parser.feed(html or "")
    parser.close()
    texts = [" ".join("".join(block.parts).split()) for block in parser.blocks]
    return [b for b, t in zip(parser.blocks, texts, strict=True) if t], [t for t in texts if t]


def _word_places(text: str) -> list[int]:
    """Where the distinct words of a text stand in a table of word odds."""
    return list({zlib.crc32(w.encode("utf-8", "replace")) % WORD_PLACES for w in re.findall(r"\w+|©", text.lower())})


def fit_word_odds(pages: DataFrame, html_col: str = "html", max_pages: int = 10_000, weights: BlockWeights = BlockWeights()) -> np.ndarray:
    """How much each word speaks for content, in log odds, by the blocks whose tags or names tell.

    Looks at about ``max_pages`` pages, drawn at random.  Words share ``WORD_PLACES`` places by hash.
    Words that were not seen, and all words if there are no blocks of one of the kinds, have odds 0.
    """
    share = min(1.0, max_pages / max(1, pages.count()))
    html = pages.select(F.col(f"`{html_col}`").cast("string").alias("html")).sample(share, seed=7)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, WORD_PLACES + 1), np.int64)  # the last place counts the blocks
        for batch in batches:
            for page in batch.column(0):
                for block, text in zip(*_blocks(page.as_py(), weights), strict=True):
                    if block.boilerplate or block.in_main:
                        seen[int(not block.boilerplate), [*_word_places(text), WORD_PLACES]] += 1
        places = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(seen[0, places]), pa.array(seen[1, places])], ["place", "boilerplate", "content"])

    counts = html.mapInArrow(count, "place long, boilerplate long, content long").groupBy("place").agg(F.sum("boilerplate"), F.sum("content"))
    seen = np.zeros((2, WORD_PLACES + 1))
    for place, boilerplate, content in counts.collect():
        seen[:, place] = boilerplate, content
    blocks = seen[:, -1:]
    if not blocks.all():
        return np.zeros(WORD_PLACES, np.float32)
    # Two further sightings, dealt as the blocks are, keep rare words near 0.
    kinds = blocks / blocks.sum()
    boilerplate, content = np.log(seen[:, :-1] + 2 * kinds) - np.log(kinds)
    return (content - boilerplate).astype(np.float32)


def main_text(html: str | None, weights: BlockWeights = BlockWeights(), word_odds: np.ndarray | None = None) -> str:
    """The content blocks of a page, one a line."""
    blocks, texts = _blocks(html, weights)
    if word_odds is not None:
        for block, text in zip(blocks, texts, strict=True):
            if not (block.boilerplate or block.in_main):
                block.odds += float(np.clip(word_odds[_word_places(text)].sum(), -weights.most_by_words, weights.most_by_words))
    gain = [b.odds + weights.links * min(1.0, b.linked / len(t)) + weights.per_100_chars * min(len(t), 400) / 100
            for b, t in zip(blocks, texts, strict=True)]
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1]
            apart = abs(block.depth - before.depth) + 2 * (block.container != before.container)
            edges.append((i - 1, i, weights.neighbour / (1 + apart)))
        if last.get(block.container, i - 1) != i - 1:
            edges.append((last[block.container], i, weights.same_container))
        last[block.container] = i
    return "\n".join(t for t, keep in zip(texts, minimum_cut(gain, edges), strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", weights: BlockWeights = BlockWeights(),
                      word_odds: np.ndarray | None = None) -> DataFrame:
    """Replace ``html_col`` by the page's main text in ``text_col``; other columns stay.

    ``word_odds`` come from :func:`fit_word_odds`; without them only tags and names tell what a block is.
    Null and empty pages have an empty text.  A column named ``text_col`` is replaced.
    """
    ready = pages.withColumn(text_col, F.col(f"`{html_col}`").cast("string"))
    ready = ready if html_col == text_col else ready.drop(html_col)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            for at, to in row_blocks(batch.column(place)):
                columns = batch.slice(at, to - at).columns
                columns[place] = pa.array([main_text(x, weights, word_odds) for x in columns[place].to_pylist()], batch.schema.field(place).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return ready.mapInArrow(extract, T.StructType(ready.schema.fields))
