"""Main text of web pages by the text-to-tag ratio of their lines.

A streaming parser turns a page into lines, one per block of text, with the
tags met in each.  The ratios of text to tags are smoothed with a Gaussian
along the page and split into two clusters; regions of the page whose lines
belong to the higher cluster are content.  Menus, forms and the like are left
out by their tags.  Within an article short sections and titles are content too, unless they
are mostly links or something speaks against them.  Class names that speak of adverts or comments, and a place
outside the page's articles, lower a line's ratio but do not decide alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never content.
LEFT_OUT = frozenset("head nav footer aside form script style noscript template svg canvas iframe object button select textarea dialog menu".split())
#: Words in an element's class, id or role that speak against its being content.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice notices popup promo promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements that hold other blocks and are closed explicitly.
REGIONS = frozenset("html body main article section div header table tbody tr ul ol dl blockquote figure details center".split())
#: Elements that are judged by themselves; lists, tables and quotes belong to the region around them.
JUDGED = frozenset("html body main article section div details center".split())
#: Elements that begin and end a line of text.
BLOCKS = REGIONS | LEFT_OUT | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre hr figcaption summary address caption".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SMOOTHING_LINES = 1.0
#: Characters a tag from which a line is prose, however much longer others are.
PROSE = 80
#: What is left of a line's ratio for each thing that speaks against it.
DOUBTED = 0.25


class PageLines(HTMLParser):
    """Collects (text, tags, characters in links, region, in an article, doubts) for every line outside what is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool, int]] = []
        self.open: list[tuple[str, bool, int, bool, int]] = [("", False, 0, False, 0)]
        self.regions, self.tags, self.text, self.in_link, self.linked = 0, 0, [], False, 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, *self.open[-1][2:]))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        self.tags += 1
        if tag in VOID:
            return
        _, hidden, region, article, doubts = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().replace("-", " ").replace("_", " ").split()
        out = tag in LEFT_OUT or (tag == "header" and not article)
        doubted = tag not in ("html", "body", "main") and not MARKS.isdisjoint(names)
        if tag in REGIONS or out or doubted:
            if tag in JUDGED or doubted:
                self.regions += 1
                region = self.regions
            self.open.append((tag, hidden or out, region, article or tag in ("article", "main"), doubts + doubted))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "a":
            self.in_link = False
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def close(self) -> None:
        super().close()
        self._end_line()


def content_threshold(ratios: np.ndarray) -> float:
    """Least value of the higher of two clusters; all values count if they hardly differ."""
    low, high = ratios.min(), ratios.max()
    if high <= 2 * low:
        return low
    for _ in range(50):
        upper = ratios >= (low + high) / 2
        moved = ratios[~upper].mean(), ratios[upper].mean()
        if moved == (low, high):
            break
        low, high = moved
    return (low + high) / 2


def main_text(html: str) -> str:
    """Lines of the content regions in page order, joined by a line feed."""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.lines
    if not lines:
        return ""
    articles = any(article for *_, article, _ in lines)
    ratios = np.array([min(PROSE, len(text) / max(1, tags)) * DOUBTED ** (doubts + (articles and not article)) for text, tags, _, _, article, doubts in lines])
    weights = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)
    smooth = np.convolve(ratios, weights)[3:-3]
    # Smoothing bridges short lines; a region also needs a line that is rich in text by itself.
    content = (smooth >= content_threshold(smooth)) & (ratios >= content_threshold(ratios))
    content |= ratios == ratios.max()
    # A region is content as a whole, so that its short lines and headings stay.
    chosen = {region for (_, _, _, region, *_), is_content in zip(lines, content) if is_content}
    plain: dict[int, int] = {}
    for text, _, linked, region, article, doubts in lines:
        if article and not doubts:
            plain[region] = plain.get(region, 0) + len(text) - 2 * linked
    chosen.update(region for region, more in plain.items() if more > 0)
    return "\n".join(text for text, _, _, region, *_ in lines if region in chosen)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = pa.array([main_text(h) if h else "" for h in rows["html"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
