"""Main text of a web page, from parser events and text density.

The standard library's parser streams over the page.  Elements that are never
article text (scripts, menus, forms, and whatever calls itself a sidebar, an
advert or a comment section) are skipped; the rest becomes lines, one per text
block.  A longer name with such a word in it, like related-work, may be that of
a section, so its element is left out only if most of its text is links.  Each line has a text-to-tag ratio.  The ratios are smoothed with a
Gaussian, and a threshold between their two clusters marks the dense lines.
The content region is the innermost element that holds nearly all dense text;
within it short lines and lists of links belong to the article as well.  An
article may go on beside that element, in sections of shorter paragraphs, so of
the text around it only lists of links are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a text block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select textarea input iframe object svg canvas"
    " audio video dialog menu".split()
)
#: Roles with the same meaning.
SKIPPED_ROLES = frozenset(
    "navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split()
)
#: Words in class names and ids of parts that are not the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs header masthead topbar footer colophon"
    " sidebar widget widgets related recommended recommendations teaser teasers share sharing social follow newsletter"
    " subscribe subscription signup login search comment comments commentlist disqus respond replies pagination pager"
    " toolbar copyright outbrain taboola".split()
)
#: Words that say where or in what such a part stands, like left in sidebar-left.
PLACING = frozenset(
    "box container wrapper wrap inner outer block section area panel bar list posts articles stories buttons slot unit"
    " left right top bottom site".split()
)
#: Elements whose ids are made from their own text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt".split())
#: Elements that can be the content region.
CONTAINERS = frozenset("html body main article section div td".split())
#: Names of an article's own title part.
TITLE_NAMES = frozenset(("header", "banner", "masthead"))
#: First words of names that say what a part lacks or stands beside, like no-sidebar.
ABSENT = frozenset("no not has with without hide".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
REGION_SHARE = 0.9
SMOOTHING = (1.0, math.exp(-0.5), math.exp(-2.0))


class _Open(NamedTuple):
    """An open element, with what its open ancestors and itself amount to."""

    tag: str = ""
    #: The innermost container, and the innermost element whose name leaves open whether it is article text.
    container: int = 0
    doubt: int = 0
    in_article: bool = False
    in_heading: bool = False
    in_title: bool = False


class _Lines(HTMLParser):
    """Lines of a page as (text, tags since the last line, innermost container, whether it is a main heading, linked characters).

    Elements are numbered in page order, and lines name only the innermost one;
    ``containers`` and ``doubts`` lead from there to the outer ones.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open()]
        self.opened: Counter[str] = Counter()
        self.skipping = 0
        self.elements = 0
        self.lines: list[tuple[str, int, int, bool, int]] = []
        self.containers: dict[int, int] = {}
        self.articles: set[int] = set()
        self.doubts: dict[int, int] = {}
        self.doubted: list[int] = []
        self.text: list[str] = []
        self.tags = 0
        self.linking = 0
        self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inner = self.open[-1]
            self.lines.append((text, self.tags, inner.container, inner.in_title, self.linked))
            self.doubted.append(inner.doubt)
            self.tags = 0
        self.text.clear()
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br" or tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag == self.open[-1].tag and tag in ("p", "li"):
            self._close(len(self.open) - 1)
        self.elements += 1
        outer = self.open[-1]
        container = outer.container
        if tag in CONTAINERS:
            container = self.elements
            self.containers[container] = outer.container
        self.opened[tag] += 1
        self.open.append(
            _Open(
                tag,
                container,
                outer.doubt,
                outer.in_article or tag in ("article", "main"),
                outer.in_heading or tag in HEADINGS,
                outer.in_title or tag == "h1",
            )
        )
        if tag in ("article", "main"):
            self.articles.add(self.elements)
        if tag == "a" and not self.linking:
            given = {k for k, _ in attrs}
            if "href" in given or given.isdisjoint(("name", "id")):  # others are link targets
                self.linking = len(self.open)
        if not self.skipping and self._is_apart(tag, attrs):
            self.skipping = len(self.open)

    def _is_apart(self, tag, attrs) -> bool:
        if tag in SKIPPED:
            return True
        inside = self.open[-2].in_article
        if tag == "header" and not inside:
            return True
        found = {k: v or "" for k, v in attrs}
        if found.get("role", "").lower() in SKIPPED_ROLES or "hidden" in found or HIDDEN.search(found.get("style", "")):
            return True
        if tag in ("body", "html"):
            return False
        apart = SKIPPED_NAMES - TITLE_NAMES if inside or tag in ("article", "main") else SKIPPED_NAMES
        names = found.get("class", "").split()
        if not self.open[-1].in_heading:
            names += found.get("id", "").split()
        for name in names:
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            if not words or words[0] in ABSENT or apart.isdisjoint(words):
                continue
            if all(w in SKIPPED_NAMES or w in PLACING for w in words):
                return True
            if tag not in INLINE and self.elements not in self.doubts:
                self.doubts[self.elements] = self.open[-1].doubt
                self.open[-1] = self.open[-1]._replace(doubt=self.elements)
        return False

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1) if self.opened[tag] else ():
            if self.open[at].tag == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break

    def _close(self, at: int) -> None:
        self.opened.subtract(element.tag for element in self.open[at:])
        del self.open[at:]
        if self.skipping > at:
            self.skipping = 0
        if self.linking > at:
            self.linking = 0

    def parse_html_declaration(self, i):
        # Browsers read ``<![`` as a comment up to the next ``>``; the parser would stop at some of them.
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_data(self, data):
        if not self.skipping:
            self.text.append(data)
            if self.linking:
                self.linked += len(data.strip())


def _smoothed(ratios: list[float]) -> list[float]:
    reach = len(SMOOTHING) - 1
    out = []
    for i in range(len(ratios)):
        near = range(max(0, i - reach), min(len(ratios), i + reach + 1))
        weights = [SMOOTHING[abs(i - j)] for j in near]
        out.append(sum(w * ratios[j] for w, j in zip(weights, near)) / sum(weights))
    return out


def _threshold(values: list[float]) -> float:
    """The value midway between the means of the two clusters it makes."""
    at = sum(values) / len(values)
    for _ in range(20):
        low, high = [v for v in values if v < at], [v for v in values if v >= at]
        if not low:
            return at
        new = (sum(low) / len(low) + sum(high) / len(high)) / 2
        if abs(new - at) < 1e-6:
            break
        at = new
    return at


def _totals(amounts, outer: dict[int, int]) -> Counter[int]:
    """Sums of the ``(element, amount)`` pairs in every element, inner elements included."""
    sums: Counter[int] = Counter()
    for element, amount in amounts:
        sums[element] += amount
    for element in reversed(outer):  # inner elements come after outer ones
        sums[outer[element]] += sums[element]
    return sums


def main_text(html: str | None) -> str:
    """The article of a page; white space is one space within a block and between blocks."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    unlinked_less_linked = _totals(
        ((doubt, len(line[0]) - 2 * line[4]) for line, doubt in zip(page.lines, page.doubted)), page.doubts
    )
    left_out = {0: False}
    for element, outer in page.doubts.items():
        left_out[element] = left_out[outer] or unlinked_less_linked[element] < 0
    lines = [line for line, doubt in zip(page.lines, page.doubted) if not left_out[doubt]]
    if not lines:
        return ""
    density = _smoothed([len(text) / max(1, tags) for text, tags, *_ in lines])
    least = _threshold(density)
    held = _totals(((line[2], len(line[0])) for line, d in zip(lines, density) if d >= least), page.containers)
    # The last element that holds enough is the innermost.
    region = max(e for e, chars in held.items() if chars >= REGION_SHARE * held[0])
    path = [region]
    while path[-1]:
        path.append(page.containers[path[-1]])
    region = next((e for e in path if e in page.articles), region)
    # The blocks beside the region are the outermost elements that do not hold it.
    holders = set(path[path.index(region) + 1 :])
    block_of: dict[int, int | None] = {0: None if region else 0}
    for element, outer in page.containers.items():
        above = block_of[outer]
        block_of[element] = above if above is not None else None if element in holders else element
    blocks = [block_of[line[2]] for line in lines]
    begins = blocks.index(region)
    unlinked: dict[int | None, int] = {None: 0}
    for (text, *_, linked), block in zip(lines, blocks):
        if block is not None:
            unlinked[block] = unlinked.get(block, 0) + len(text) - 2 * linked
    return " ".join(
        text
        for i, ((text, _, _, heading, linked), block) in enumerate(zip(lines, blocks))
        if block == region
        or heading and i < begins
        or unlinked[block] > 0
        or len(text) > 2 * linked and any(map(str.isalnum, text))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a page without text has an empty one.

    A null page counts as empty; repeated rows are extracted each on its own;
    other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(pages):
        import pyarrow as pa

        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(table(spark, folder, "pages"))
