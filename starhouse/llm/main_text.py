"""The main text of web pages: the article without menus, adverts, notices and reader comments.

Parser events are turned into lines, one per block of the page.  Text is dense in an article and
thin in menus, so the ratio of characters to tags, smoothed over neighbouring lines, splits the
lines into two clusters.  The element that holds the dense lines is the content region.  Short
paragraphs and headings inside it stay, which the ratio alone would lose; elements that say what they
are (navigation, footers, forms, adverts, comments) go wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.hashing import text_slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Unclosed elements that end where the next of their kind begins, and what holds them.
SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "table", "th": "table"}
#: Never part of an article, whatever they hold.
DROPPED = frozenset("head script style noscript template iframe object canvas audio video svg button select textarea dialog nav footer aside menu search".split())
#: Words in a class, id or role that name what is no part of an article.
COMMENTS = frozenset("comment comments disqus respond replies".split())
ASIDE = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "dialog footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination popup promo promotion recommended "
    "related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
#: A class that begins so describes the layout: "has-sidebar" is not a sidebar.
LAYOUT = frozenset("has with no without layout page is".split())

KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)  # a Gaussian with a deviation of one line


@lru_cache(maxsize=4096)
def names_aside(names: str) -> int:
    """2 if a class, id or role names reader comments, 1 if it names another part beside the article, else 0."""
    found = 0
    for name in names.split():
        words = [w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if words and words[0] not in LAYOUT:
            found = max(found, 2 if not COMMENTS.isdisjoint(words) else int(not ASIDE.isdisjoint(words)))
    return found


class PageLines(HTMLParser):
    """Lines of text with their tags, and the elements they stand in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.depth: Counter[str] = Counter()
        self.tag, self.parent, self.aside = ["html"], [0], [0]  # of every element that can bound a region
        self.text: list[str] = []
        self.measures: list[tuple[int, int, int, int, bool]] = []  # element, characters, tags, characters in links, is a headline
        self.pieces: list[str] = []
        self.tags = self.linked = 0
        self.feed(html)
        self.close()
        self.end_line()

    def element(self) -> int:
        return self.open[-1][1] if self.open else 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.text.append(text)
            self.measures.append((self.element(), len(text), self.tags, self.linked, self.depth["h1"] > 0))
        self.pieces, self.tags, self.linked = [], 0, 0

    def leave(self, tag: str) -> None:
        while self.open:
            name, _ = self.open.pop()
            self.depth[name] -= 1
            if name == tag:
                break

    def leave_previous(self, tag: str) -> None:
        if self.depth["p"]:
            self.leave("p")
        if self.depth[tag] and tag in SIBLINGS:
            for name, _ in reversed(self.open):
                if name == tag:
                    self.leave(tag)
                    break
                if name in SIBLINGS[tag].split():
                    break

    def kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """2 for an element that goes, 1 for one that goes unless the article is inside it, else 0."""
        if tag in DROPPED:
            return 2
        inside = self.depth["article"] or self.depth["main"]
        found = int(tag == "form" or tag == "header" and not inside)
        if not attrs or tag in ("html", "body"):
            return found
        given = dict(attrs)
        style = (given.get("style") or "").replace(" ", "").lower()
        if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style:
            return 2
        named = names_aside(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
        if named == 1 and (tag in ("article", "main", "h1") or inside and "header" in (given.get("class") or "").lower()):
            named = 0
        return max(found, named)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.end_line()
            self.leave_previous(tag)
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            return
        kind, element = self.kind(tag, attrs), self.element()
        if kind or tag in BLOCK and tag != "p":
            if kind and tag not in BLOCK:
                self.end_line()
            self.tag.append("main" if ("role", "main") in attrs else tag)
            self.parent.append(element)
            self.aside.append(kind)
            element = len(self.tag) - 1
        self.open.append((tag, element))
        self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_line()
        if not self.depth[tag]:
            return
        if tag not in BLOCK:
            for name, element in reversed(self.open):
                if name == tag:
                    if element != (self.open[-2][1] if len(self.open) > 1 else 0):
                        self.end_line()
                    break
                if name in BLOCK:
                    return
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem:  # scripts and styles are no text
            return
        self.pieces.append(data)
        if self.depth["a"]:
            self.linked += len(data.strip())

    # Markup that never ends is skipped up to the next ">" or the end of the page, not read as text.

    def _skip(self, begin: int, mark: str = ">") -> int:
        at = self.rawdata.find(mark, begin)
        return len(self.rawdata) if at < 0 else at + len(mark)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return i + 5 if self.rawdata.startswith("<!-->", i) else self._skip(i + 4, "-->")

    def parse_html_declaration(self, i: int) -> int:
        return self._skip(i)

    def parse_pi(self, i: int) -> int:
        return self._skip(i)

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return self._skip(i) if end < 0 else end

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return self._skip(i) if end < 0 else end


def dense_lines(characters: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster with more text per tag, after smoothing over neighbours."""
    ratio = characters / np.maximum(tags, 1)
    reach = len(KERNEL) // 2
    smooth = np.convolve(ratio, KERNEL)[reach : reach + len(ratio)] / np.convolve(np.ones(len(ratio)), KERNEL)[reach : reach + len(ratio)]
    least = smooth.mean()
    for _ in range(20):  # two means
        dense = smooth >= least
        if dense.all():
            break
        middle = (smooth[dense].mean() + smooth[~dense].mean()) / 2
        if middle == least:
            break
        least = middle
    return smooth >= least


def _going(page: PageLines, least: int) -> list[bool]:
    """Whether each element is left out, counting marks of at least ``least``."""
    holds = [False] * len(page.tag)
    for i in range(len(page.tag) - 1, 0, -1):
        holds[page.parent[i]] |= holds[i] or page.tag[i] in ("article", "main") and not page.aside[i]
    out = [False]
    for i in range(1, len(page.tag)):
        kind = page.aside[i]
        out.append(out[page.parent[i]] or kind == 2 or kind >= least and not holds[i])
    return out


def _region(page: PageLines, weight: np.ndarray, titled: np.ndarray) -> list[int]:
    """The elements that hold the content, given the dense text and the headlines inside each element."""
    for tag in ("article", "main"):
        tops, below = [], [False] * len(page.tag)
        for i in range(1, len(page.tag)):
            below[i] = below[page.parent[i]] or page.tag[i] == tag
            if page.tag[i] == tag and not below[page.parent[i]] and weight[i]:
                tops.append(i)
        held = weight[tops].sum() if tops else 0
        if 2 * held >= weight[0] and held:
            heaviest = max(tops, key=lambda i: weight[i])
            chosen = [heaviest] if 2 * weight[heaviest] > held else tops
            break
    else:
        chosen, at = [0], 0
        children: dict[int, list[int]] = {}
        for i in range(1, len(page.tag)):
            children.setdefault(page.parent[i], []).append(i)
        while at in children:
            at = max(children[at], key=lambda i: weight[i])
            if 5 * weight[at] < 4 * weight[0]:
                break
            chosen = [at]
    if len(chosen) == 1 and not titled[chosen[0]]:
        above = chosen[0]
        while above and not titled[above]:
            above = page.parent[above]
        if page.tag[above] not in ("html", "body"):
            return [above]
    return chosen


def main_text(html: str) -> str:
    """The article of one page, its blocks joined by one space."""
    page = PageLines(html)
    if not page.text:
        return ""
    element, characters, tags, linked, headline = np.array(page.measures).T
    dense = dense_lines(characters, tags)
    for least in (1, 2):  # a page whose whole text stands in doubtful elements keeps it
        gone = np.array(_going(page, least))
        stays = ~gone[element]
        if stays.any():
            break
    else:
        return ""
    if not (dense & stays).any():
        dense = stays
    weight, titled = np.zeros(len(page.tag), dtype=np.int64), np.zeros(len(page.tag), dtype=np.int64)
    np.add.at(weight, element, characters * (dense & stays))
    np.add.at(titled, element, headline * stays)
    for i in range(len(page.tag) - 1, 0, -1):
        weight[page.parent[i]] += weight[i]
        titled[page.parent[i]] += titled[i]
    region = _region(page, weight, titled)
    inside = np.zeros(len(page.tag), dtype=bool)
    inside[region] = True
    for i in range(1, len(page.tag)):
        inside[i] |= inside[page.parent[i]]
    keep = stays & inside[element]
    if page.tag[region[0]] not in ("article", "main"):
        menu = (linked * 10 >= characters * 9) & ~dense
        keep &= ~menu
        if page.tag[region[0]] in ("html", "body"):
            ends = np.flatnonzero(keep & (dense | (headline == 1)))
            keep[: ends[0]] = keep[ends[-1] + 1 :] = False
    keep |= stays & (headline == 1) & (not titled[region].any())
    return " ".join(t for t, k in zip(page.text, keep, strict=True) if k)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The main text of every page, from its whole HTML.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space in page order.  Returns the columns ``keep`` and ``text``, one row per input
    row.  ``text`` is empty if the HTML is null or empty or holds no text.  HTML without any markup is
    its own text.
    """
    row = F.struct(*(F.col(c) for c in keep))
    kinds = ", ".join(f"`{c}`: {pages.schema[c].dataType.simpleString()}" for c in keep)
    found = pages.select(row.alias("row"), F.col(html_col).alias("html")).mapInArrow(_extracted, f"row struct<{kinds}>, text string")
    return found.select("row.*", "text")
