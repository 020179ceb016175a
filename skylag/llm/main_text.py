"""The main text of web pages by a minimum cut.

A page is a row of text blocks. What speaks for and against a block being content (the
elements around it, their names, length, links, sentences) becomes its capacity to the two
terminals; neighbouring blocks and blocks of one parent are tied by edges. The cheapest cut
through the graph tells content from boilerplate. A name that only contains a word of menus
or adverts, such as ``related-work``, is weak evidence, which the text around it can outweigh.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style template noscript title svg math iframe object select textarea button canvas".split())
#: Elements that may stand in a page's head; anything else ends a head that has no end tag.
IN_HEAD = frozenset("html head base link meta noscript script style template title".split())
#: Tags and words of class, id and role attributes that speak against content, and for it.
AGAINST = frozenset("""ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright dialog discussion disqus feedback footer form gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo promotion reaction reactions related
    replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar
    widget""".split())
FOR = frozenset("article articlebody body content entry main maincontent post story text".split())
#: Words of such names that say nothing by themselves.
PLAIN = frozenset("""area bar block bottom box btn button buttons center column container group inner item items layout left link
    links list module outer page panel region right row section site sticky title top unit wrap wrapper""".split())

#: What an element's certain and uncertain evidence weighs, and ties between blocks.
HINT, WEAK_HINT, TIE, WEAK_TIE = 4.0, 1.0, 1.0, 0.15


class _Page(HTMLParser):
    """Splits a page into blocks: text, linked characters, hint, heading, parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int]] = []
        self.hidden = 0
        self.links = 0
        self.seen = 0
        self.blocks: list[tuple[str, int, float, bool, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def _close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            place = next(((hint, number) for tag, hint, number in reversed(self.open) if tag in BLOCKS and tag != "p"), (0.0, 0))
            heading = any(tag[0] == "h" and tag[1:].isdigit() for tag, _, _ in self.open[-3:])
            self.blocks.append((text, self.linked, place[0], heading, place[1]))
        self.parts, self.linked = [], 0

    def _hint(self, tag: str, attributes: list[tuple[str, str | None]]) -> float:
        """What the element says of its content, added to weak evidence from around it.

        Certain evidence is the tag itself, or a name made of telling and plain words only;
        it holds for all that is inside, unless something inside is certain boilerplate.
        """
        above = self.open[-1][1] if self.open else 0.0
        if tag in ("html", "body"):
            return 0.0
        if tag == "header" and above >= HINT - WEAK_HINT:
            return above
        certain, weak = {tag} & AGAINST or {tag} & {"article", "main"}, set()
        for name, value in attributes:
            for label in (value or "").split() if name in ("class", "id", "role") else ():
                told = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", label).lower()))
                (certain if told <= AGAINST | FOR | PLAIN else weak).update(told & (AGAINST | FOR))
        if bool(certain & AGAINST) != bool(certain & FOR):
            return -HINT if certain & AGAINST or above <= WEAK_HINT - HINT else HINT
        return above + WEAK_HINT * (bool(weak & FOR) - bool(weak & AGAINST))

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._in_head() and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in BLOCKS:
            self._close_block()
            if self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
                self.open.pop()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.seen += 1
        self.open.append((tag, self._hint(tag, attributes), self.seen))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._close_block()
        if any(tag == name for name, _, _ in self.open):
            while True:
                name = self.open.pop()[0]
                self.hidden -= name in HIDDEN
                self.links -= name == "a"
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def opinion(text: str, linked: int, hint: float, heading: bool) -> float:
    """Cost of calling a block boilerplate, less the cost of calling it content."""
    length = len(text)
    value = hint + 0.1 + min(length, 400) / 200 - 3.0 * min(1.0, linked / length)
    return value + (0.6 if text[-1] in ".!?:…\"”" else 0.0) + (0.5 if heading else 0.0)


def content_side(opinions: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the content side of a minimum cut, by maximum flow along shortest paths.

    A node's opinion is its capacity from the content terminal if positive, else to the
    other one. A tie has its capacity both ways. Each node short of flow looks for it around
    itself, so a long page costs little more per block than a short one.
    """
    left = list(opinions)
    near: list[dict[int, float]] = [{} for _ in left]
    for a, b, weight in ties:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    closed: set[int] = set()  # nodes that flow can never reach again
    for target in [i for i, value in enumerate(left) if value < 0]:
        while left[target] < -1e-9 and target not in closed:
            toward, queue, source = {target: target}, deque([target]), None
            while queue and source is None:
                node = queue.popleft()
                for other in near[node]:
                    if near[other][node] > 1e-9 and other not in toward and other not in closed:
                        toward[other] = node
                        if left[other] > 1e-9:
                            source = other
                            break
                        queue.append(other)
            if source is None:
                closed.update(toward)
                break
            path = [source]
            while path[-1] != target:
                path.append(toward[path[-1]])
            flow = min(-left[target], left[source], *(near[a][b] for a, b in zip(path, path[1:])))
            left[target] += flow
            left[source] -= flow
            for a, b in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    content = {i for i, value in enumerate(left) if value > 1e-9}
    queue = deque(content)
    while queue:
        for other, room in near[queue.popleft()].items():
            if room > 1e-9 and other not in content:
                content.add(other)
                queue.append(other)
    return [i in content for i in range(len(left))]


def main_text(html: str) -> str:
    """Content blocks of a page in order, one on a line; empty if it has none.

    A tag that the page's end cuts off is no text.
    """
    page = _Page()
    page.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))
    page.close()
    page._close_block()
    blocks = page.blocks
    ties, last = [], {}
    for i, (_, _, _, _, parent) in enumerate(blocks):
        if i:
            ties.append((i - 1, i, TIE if blocks[i - 1][4] == parent else WEAK_TIE))
        if last.get(parent, i - 1) != i - 1:
            ties.append((last[parent], i, TIE / 2))
        last[parent] = i
    kept = content_side([opinion(*block[:4]) for block in blocks], ties)
    return "\n".join(block[0] for block, inside in zip(blocks, kept) if inside)


def extract(html: Column) -> Column:
    """Main text of each page; a null page is empty."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return extracted(html)


def report(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = inputs.read(spark, base, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
