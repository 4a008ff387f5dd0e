"""Main text of web pages by composite text density.

Each element of a page has a density: its characters per tag, lowered the more
of them are links. An article's paragraphs are dense, and the element whose
children have the largest sum of densities holds them. The least density on the
way from there up to the body then tells which of its neighbours belong to the
text as well. Elements whose tag or name says that they are menus, adverts,
comments and the like are left out first, whatever their density.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from chatpulse.llm.token_ids import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on with the text around them; all others start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that are never part of an article's text.
UNREAD = frozenset("""aside audio button canvas datalist dialog embed fieldset footer form frame frameset head iframe
    input map math menu nav noframes noscript object option script select style svg template textarea title video""".split())
#: Words in an element's class or id that say the same.
NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup
    promo promoted promotion related replies respond share sharing sidebar sidebars social sponsor sponsored subscribe
    toolbar widget widgets""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Elements that a new one closes if it is still open, and those that such a search does not leave.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Page(HTMLParser):
    """The elements of a page in document order, each with the number of its parent, and its runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.unread = ["page"], [-1], [False]
        self.runs: list[tuple[int, str]] = []  # element and text; a lone space stands between blocks
        self._open, self._count = [0], Counter()
        cut = html.rfind("<")  # a tag that the page's end cuts off is no text
        self.feed(html[:cut] if html.find(">", cut) < 0 and re.match("<[a-z/!?]", html[cut:cut + 2], re.I) else html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.runs.append((self._open[-1], " "))
            if self._count["p"] and tag not in VOID:
                self._close("p")
        if tag in CLOSES:
            closed, within = CLOSES[tag]
            for at in reversed(self._open):
                if self.tags[at] in within:
                    break
                if self.tags[at] in closed:
                    self._close(self.tags[at])
                    break
        self.parents.append(self._open[-1])
        self.unread.append(tag in UNREAD or _is_named_unread(dict(attrs)) or self._is_page_header(tag))
        self.tags.append(tag)
        if tag not in VOID:
            self._open.append(len(self.tags) - 1)
            self._count[tag] += 1

    def _is_page_header(self, tag: str) -> bool:
        return tag == "header" and not self._count["article"] and not self._count["main"]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.runs.append((self._open[-1], " "))
        if self._count[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Closes the innermost open element of a tag and all inside it."""
        while True:
            closed = self.tags[self._open.pop()]
            self._count[closed] -= 1
            if closed == tag:
                return

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def handle_data(self, data: str) -> None:
        self.runs.append((self._open[-1], data))


def _is_named_unread(attrs: dict[str, str | None]) -> bool:
    if not attrs:
        return False
    names = re.findall(r"[a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
    return (not NAMES.isdisjoint(names) or (attrs.get("role") or "").lower() in ROLES or "hidden" in attrs
            or attrs.get("aria-hidden") == "true" or bool(HIDDEN.search(attrs.get("style") or "")))


def main_text(html: str | None) -> str:
    """The text of a page's article, blocks joined by one space; empty if there is none."""
    page = Page(html or "")
    tags, parents, count = page.tags, page.parents, len(page.tags)
    # A name such as "no-sidebar" on a wrapper says nothing about the article inside it.
    holds = [tag in ("article", "main", "body") for tag in tags]
    for at in range(count - 1, 0, -1):
        holds[parents[at]] |= holds[at]
    unread = [mark and (tag in UNREAD or not held) for mark, tag, held in zip(page.unread, tags, holds)]
    linked = [tag == "a" for tag in tags]
    for at in range(1, count):
        unread[at] |= unread[parents[at]]
        linked[at] |= linked[parents[at]]

    runs = [(at, text) for at, text in page.runs if not unread[at]]
    chars, link_chars = [0] * count, [0] * count
    for at, text in runs:
        size = len(text) - text.count(" ")
        chars[at] += size
        link_chars[at] += size * linked[at]
    inside = [int(not skip) for skip in unread]
    links = [int(tag == "a" and not skip) for tag, skip in zip(tags, unread)]
    last = list(range(count))  # the last element inside each
    for at in range(count - 1, 0, -1):
        up = parents[at]
        for totals in (chars, link_chars, inside, links):
            totals[up] += totals[at]
        last[up] = max(last[up], last[at])

    body = tags.index("body") if "body" in tags else 0
    link_share = max(link_chars[body], 1) / max(chars[body], 1)
    density = [_density(*numbers, link_share) for numbers in zip(chars, link_chars, inside, links)]
    sums = [0.0] * count
    for at in range(1, count):
        sums[parents[at]] += density[at] * (not unread[at])
    chosen = _text_elements(tags, parents, last, density, sums, unread, body)
    within = [0] * (count + 1)
    for at in chosen:
        within[at] += 1
        within[last[at] + 1] -= 1
    within = list(accumulate(within))
    return " ".join("".join(text for at, text in runs if text == " " or within[at]).split())


def _density(chars: int, link_chars: int, tags: int, links: int, link_share: float) -> float:
    """Characters per tag, adjusted for links; counts of nothing are taken as one."""
    if not chars:
        return 0.0
    tags, links, link_chars, others = max(tags, 1), max(links, 1), max(link_chars, 1), max(chars - link_chars, 1)
    base = log(chars / others * link_chars + link_share * chars + e)
    return chars / tags * max(log(chars / link_chars * tags / links), 0.0) / log(base)


def _text_elements(tags: list[str], parents: list[int], last: list[int], density: list[float], sums: list[float],
                   unread: list[bool], body: int) -> list[int]:
    """The element with the largest density sum, and its neighbours that reach the threshold."""
    best = max(range(body, last[body] + 1), key=lambda at: (sums[at] * (not unread[at]), -at))
    path = [best]
    while path[-1] != body:
        path.append(parents[path[-1]])
    for at in path[::-1]:
        if tags[at] == "article":  # says itself where the text begins and ends
            return [at]
    least = min(density[at] for at in path)
    on_path = set(path)
    beside = [at for at in range(body + 1, last[body] + 1)
              if parents[at] in on_path and at not in on_path and density[at] >= least and sums[at] >= sums[best] / 4]
    return [best, *beside]


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, from its whole html.

    A null or empty page has an empty text; repeated rows come back once each.
    Character references are decoded, and white space is one space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars bigint")
