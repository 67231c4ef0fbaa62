"""Main text of web pages by the distribution of text over their lines.

A page becomes a list of lines, one for each block of text. Sums over a sliding
window of lines surge within the article and dive to none between its parts and
the rest of the page; every part that surges is kept. Blocks that are marked as
something else than the article, such as menus, adverts or comments, are left
out, unless they are a box around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.tokens import slices
from staffcast.sources.tables import read_table

# Elements that never hold article text.
SKIPPED = frozenset("""
aside button canvas datalist dialog footer head iframe math menu nav noscript object script select style svg template textarea title
""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line of text.
INLINE = frozenset("""
a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
""".split())
# Words in a class, id or role that mark a part as no article text.
MARKS = re.compile(
    r"(?:^|\s|(?<!has)(?<!with)(?<!no)[_-])(?:ads?|adsbygoogle|adslot|advert\w*|alert|banner|breadcrumbs?|comments?|commentlist|consent|contentinfo|cookies?|disqus|footer|"
    r"gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|"
    r"sharing|sidebar|signup|social|sponsor\w*|subscribe|teasers?|toolbar|widget)(?:$|[\s_-])"
    # These words also end the names of subjects, such as a job search.
    r"|(?:^|\s|(?:^|\s)(?:site|page|header|top|quick|social)[_-])(?:search|share)(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Lines(HTMLParser):
    """Collects a page's lines as (text, letters outside links, part, box).

    A part is an ``article`` or ``main`` element, a box is a form or an element
    marked as something else than the article; 0 stands for neither. Which of
    them count is known only at the end of the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.pieces: list[str] = []
        self.plain = 0
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, and whether it hides its content, is a part or a box
        self.tags: Counter[str] = Counter()  # of the open elements
        self.hidden = self.links = 0
        self.parts, self.boxes = [0], [0]  # the open ones
        self.part_around, self.box_around = [0], [0]  # what each part or box lies in
        self.box_of_part = [0]

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.plain, self.parts[-1], self.boxes[-1]))
        self.pieces, self.plain = [], 0

    def close(self) -> None:
        super().close()
        self.end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag not in INLINE and self.tags["p"]:
            self.close_through("p")  # a paragraph ends where the next block begins
        given = dict(attrs)
        marks = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role"))))
        hides = (tag in SKIPPED or tag == "header" and len(self.parts) == 1 or "hidden" in given
                 or tag in ("label", "legend") and self.tags["form"] > 0 or bool(HIDDEN.search(given.get("style") or "")))
        box = tag == "form" or tag not in ("html", "body", "main") and bool(MARKS.search(marks))
        part = tag in ("article", "main")
        self.open.append((tag, hides, part, box))
        self.tags[tag] += 1
        self.hidden += hides
        self.links += tag == "a"
        if box:
            self.box_around.append(self.boxes[-1])
            self.boxes.append(len(self.box_around) - 1)
        if part:
            self.part_around.append(self.parts[-1])
            self.parts.append(len(self.part_around) - 1)
            self.box_of_part.append(self.boxes[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if self.tags[tag]:
            self.close_through(tag)

    def close_through(self, tag: str) -> None:
        """Close the innermost ``tag`` and whatever was left open inside it."""
        last = ""
        while last != tag:
            last, hides, part, box = self.open.pop()
            self.tags[last] -= 1
            self.hidden -= hides
            self.links -= last == "a"
            if part:
                self.parts.pop()
            if box:
                self.boxes.pop()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.plain += 0 if self.links else len(data.strip())


def with_outer(chosen: set[int], around: list[int]) -> set[int]:
    """The chosen elements and all that they lie in."""
    for i in reversed(range(len(around))):
        if i in chosen:
            chosen.add(around[i])
    return chosen


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """The article of a page: its lines in order, joined by one space.

    ``window`` lines in a row without text outside links cut a page into
    stretches. A stretch counts in which as many lines surge to ``surge``
    characters outside links, with the short lines around them.

    The ``article`` or ``main`` element with the most text in such stretches is
    the page's article, and so are others with half as much; shorter ones are
    teasers or comments. One in a box that is marked as something else, such as
    a sidebar, only counts if there is none outside and less text. Without such
    elements all stretches that count are kept. Boxes are left out, unless they
    lie around the article or hold most of the page's text. A page that never
    surges keeps all its lines.
    """
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.close()
    letters = [plain for _, plain, _, _ in page.lines]
    if not any(letters):
        letters = [len(text) for text, _, _, _ in page.lines]
    held = [0] * len(page.box_around)
    for (_, _, _, box), n in zip(page.lines, letters):
        held[box] += n
    outside = held[0]
    for box in range(len(held) - 1, 0, -1):
        held[page.box_around[box]] += held[box]
    boxes = {0} | {box for box in range(1, len(held)) if 2 * held[box] > held[0]}

    size: Counter[int] = Counter()
    for part in {part for _, _, part, _ in page.lines if part}:
        # Boxes within the part don't count as its text.
        own = [(text, plain) for text, plain, p, box in page.lines if p == part and box == page.box_of_part[part]]
        size[part] = sum(plain for _, plain in surging(own, window, surge)) or min(sum(plain for _, plain in own), surge - 1)
    free = {part: n for part, n in size.items() if page.box_of_part[part] in boxes}
    if not free or max(free.values()) < surge:
        free |= {part: n for part, n in size.items() if n > outside}
    parts: set[int] = set()
    if free:
        most = max(free.values())
        parts = {part for part, n in free.items() if 2 * n >= most}
        boxes |= {page.box_of_part[part] for part in parts}
        parts = with_outer(parts, page.part_around)
    boxes = with_outer(boxes, page.box_around)
    lines = [line for line in page.lines if line[3] in boxes]
    chosen = [text for text, _, part, _ in lines if part and part in parts]
    return " ".join(chosen or [text for text, _ in surging([line[:2] for line in lines], window, surge)] or [line[0] for line in lines])


def surging(lines: list[tuple[str, int]], window: int, surge: int) -> list[tuple[str, int]]:
    """The lines, as (text, letters outside links), of all stretches that surge, without the links at their ends."""
    lengths = [plain for _, plain in lines]
    filled = [i for i, n in enumerate(lengths) if n]
    cuts = [k for k in range(1, len(filled)) if filled[k] - filled[k - 1] > window]
    kept = []
    for first, last in zip([0, *cuts], [*cuts, len(filled)]):
        at = filled[first:last]
        if any(sum(lengths[i:i + window]) >= surge for i in at):
            kept += lines[at[0]:at[-1] + 1]
    return kept


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Null and empty pages, and pages without text, give an empty text. Repeated
    rows are kept; other columns are ignored.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            html = frame["html"].tolist()
            for part in slices(html):
                yield frame.iloc[part][["page_id", "url"]].assign(text=[main_text(h) for h in html[part]])

    texts = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    return texts.mapInPandas(extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_table(spark, folder, "pages"))
