"""The main text of web pages by line-block distribution.

Markup is stripped into lines, one per text block, leaving out elements that
never hold the article (menus, forms, scripts, adverts, comments and the like).
The lengths of the lines are summed over a sliding window.  The main text runs
from where the sums first surge to where they last dive.  Short lines at either
end, such as a heading, belong to it if they stand in the same section of the
page.  An article is one section, however it is divided, and an element around
a single block is none.

A menu, form or side part that holds the article itself, as where the whole page
is one form or a menu is never closed, isn't left out.

Text outside the articles of a page counts if it is longer than they are, as
beside a teaser.  An article named like a side part of the page, such as
"related", is left out beside a longer text.
"""

from __future__ import annotations

import html
import posixpath
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Comments, elements whose content is no markup, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold other blocks; only these are tracked.
HOLDERS = frozenset("article aside blockquote body button center details dialog div dl fieldset figure footer "
                    "form head header html main menu nav ol search section select table td ul".split())
ARTICLE = frozenset(("article", "main"))
OUTSIDE = frozenset("aside button dialog footer form head menu nav search select".split())
#: Elements, and words in a class, id or role, whose text is never the article.
NEVER = frozenset("button dialog head search select".split())
NEVER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|cookies?|consent|gdpr|notices?|"
    r"alerts?|newsletter|subscribe|subscription|comments?|respond|disqus|popup|modal|login|signup)(?:$|[\s_-])", re.I)
#: Words in a class, id or role that mark a part of the page as not the article.  "no-sidebar" and the
#: like say how the page is laid out around its article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banner|sidebar|menu|nav|navbar|"
    r"navigation|breadcrumbs?|footer|masthead|contentinfo|complementary|cookies?|consent|gdpr|notices?|alerts?|"
    r"newsletter|subscribe|subscription|social|share|sharing|comments?|respond|disqus|related|recommended|"
    r"popup|modal|search|login|signup|pagination|widget)(?:$|[\s_-])", re.I)
TEASER_NAMES = re.compile(r"(?:^|[\s_-])teasers?(?:$|[\s_-])", re.I)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|topbar)(?:$|[\s_-])", re.I)

WINDOW = 3
#: Characters of a line that count, so that one very long paragraph doesn't make the others look empty.
LONG = 200
#: A window counts as text from this share of the fullest window on.
SURGE = 0.2
#: Lines from this length on are sentences rather than menu entries.
SENTENCE = 50
#: A part that is left out comes back if it holds this many times the sentences of the rest, and this many characters.
MOSTLY, WHOLE = 5, 200


def _said(attrs: str) -> str:
    return " ".join(a or b or c for a, b, c in NAMES.findall(attrs)) if attrs else ""


def _outside(name: str, attrs: str, in_article: bool) -> int:
    """Whether an element is left out: 0 no, 1 unless it holds the article, 2 always."""
    if name in NEVER:
        return 2
    said = "" if name in ("html", "body", *ARTICLE) else _said(attrs)
    if name in OUTSIDE or name == "header" and not in_article or said and (
            OUTSIDE_NAMES.search(said) or not in_article and HEADER_NAMES.search(said)):
        return 2 if said and NEVER_NAMES.search(said) else 1
    return 0


class Line(NamedTuple):
    """A text block, the section it stands in, whether that is in an article or the main part, whether
    it stands alone in the page's body, the number of the side article around it (0: none), and that
    of the part around it that may be left out (0: none)."""

    text: str
    section: int
    in_article: bool
    loose: bool
    side: int
    part: int


def _without_parts(lines: list[Line], parents: list[int]) -> list[Line]:
    """The lines outside all parts, and those of parts that turn out to hold the article.

    ``parents`` says in which part each part lies.
    """
    own = np.zeros((len(parents), 2), np.int64)  # characters in sentences, and of those in an article
    for line in lines:
        if len(line.text) >= SENTENCE:
            own[line.part] += len(line.text), len(line.text) * line.in_article
    held, within = own.copy(), [[] for _ in parents]
    for part in range(len(parents) - 1, 0, -1):
        held[parents[part]] += held[part]
        within[parents[part]].append(part)
    free, (kept, article), left_out = {0}, own[0], within[0]
    while left_out and not article:
        part = max(left_out, key=lambda p: held[p].tolist())
        sentences, of_article = held[part]
        if sentences <= kept or not of_article and (sentences < WHOLE or sentences < MOSTLY * kept):
            break
        free.add(part)
        left_out.remove(part)
        left_out += within[part]
        kept, article = own[part] + (kept, article)
    return [line for line in lines if line.part in free]


def page_lines(page: str) -> list[Line]:
    """Text blocks in page order."""
    lines: list[Line] = []
    block: list[str] = []
    # Open elements: name, section number, part (-1: always left out), in an article or the main part, in an
    # article, side article.
    open_, parents = [("", 0, 0, False, False, 0)], [0]
    holders, at = [0], 0  # holders: the section around each section
    sides = 0

    def close_block():
        if block:
            text = " ".join(html.unescape("".join(block)).split())
            block.clear()
            if text:
                _, section, part, in_article, _, side = open_[-1]
                lines.append(Line(text, section, in_article, section == 0, side, part))

    for tag in MARKUP.finditer(page):
        if tag.start() > at and open_[-1][2] >= 0:
            block.append(page[at: tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            continue
        close_block()
        if name not in HOLDERS:
            continue
        if not tag["end"]:
            _, section, part, in_article, whole, side = open_[-1]
            if name in ("article", "main", "section", "div", "td") and not whole:
                holders.append(section)
                section = len(holders) - 1
            attrs = tag["attrs"]
            if name == "article" and not side and (said := _said(attrs)) and (
                    OUTSIDE_NAMES.search(said) or TEASER_NAMES.search(said)):
                sides += 1
                side = sides
            if not attrs.endswith("/"):
                outside = _outside(name, attrs, in_article) if part >= 0 else 0
                if outside == 1:
                    parents.append(part)
                    part = len(parents) - 1
                open_.append((name, section, -1 if outside == 2 else part,
                              in_article or name in ARTICLE, whole or name == "article", side))
        elif any(o[0] == name for o in open_):
            while open_.pop()[0] != name:
                pass
    if open_[-1][2] >= 0:
        block.append(page[at:])
    close_block()
    if len(parents) > 1:
        lines = _without_parts(lines, parents)
    held = np.bincount([line.section for line in lines] or [0], minlength=len(holders)).tolist()
    for section in range(len(holders) - 1, 0, -1):
        held[holders[section]] += held[section]
    for i, line in enumerate(lines):
        section = line.section
        while section and held[section] == 1:
            section = holders[section]
        lines[i] = line._replace(section=section)
    return lines


def text_span(lines: list[Line]) -> list[Line]:
    """The lines from the first surge to the last dive, and those around them in the same sections."""
    if not lines:
        return []
    sizes = np.array([min(len(line.text), LONG) for line in lines])
    sums = np.convolve(sizes, np.ones(WINDOW, int))[WINDOW - 1:]  # of a line and the next ones
    surge, dive = np.flatnonzero(sums >= SURGE * sums.max())[[0, -1]]
    inside = {line.section for line in lines[surge: dive + 1]}
    while surge and lines[surge - 1].section in inside:
        surge -= 1
    while dive + 1 < len(lines) and lines[dive + 1].section in inside:
        dive += 1
    return lines[surge: dive + 1]


def _size(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by one space; empty if there is none."""
    lines = page_lines(page or "")
    if any(line.side for line in lines):
        sizes = Counter()
        for line in lines:
            sizes[line.side] += len(line.text)
        lines = [line for line in lines if not line.side or sizes[line.side] > sizes[0]]
    marked = text_span([line for line in lines if line.in_article])
    others = text_span([line for line in lines if not line.in_article])
    # A single paragraph in the page's body, beside an article, is a notice.
    if marked and (_size(others) <= _size(marked) or len(others) == 1 and others[0].loose):
        others = []
    kept = {id(line) for line in marked + others}
    return " ".join(line.text for line in lines if id(line) in kept)


def extract_text(pages: DataFrame, html_col: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text`` with each page's main text (replacing one of that name).

    A NULL or empty page, and one without text outside its menus, gives an empty text.
    """
    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(text, run(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts_from(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    pages = spark.read.parquet(posixpath.join(root, "pages.parquet")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
