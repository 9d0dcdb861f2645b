"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags.  A block is
described by its number of words and link density, those of the blocks before
and after it, and the kind of element that it stands in.  A decision tree,
grown from the labelled blocks in ``BLOCKS``, tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside")

#: Invented examples of page blocks: the features above, then 1 for main text.
#: Link densities are in percent.  article is 1 within the page's article, -1
#: outside of it and 0 where the page marks none; aside is 1 in parts such as
#: menus, forms and comments.
BLOCKS = """
6 0 4 100 80 0 1 0 1    3 0 2 100 45 0 1 0 1     12 0 15 0 60 0 1 0 1    2 0 1 100 2 0 1 0 1
80 0 6 0 75 0 1 0 1     45 4 80 0 30 0 1 0 1     4 0 45 0 52 0 1 0 1     1 0 60 0 9 0 1 0 1
30 0 45 0 14 0 1 0 1    60 12 4 0 25 0 1 0 1     7 100 60 0 40 0 1 0 1   3 60 20 0 35 0 1 0 1
90 0 0 0 0 0 1 0 1      9 0 0 0 0 0 1 0 1        25 0 60 0 3 100 1 0 1   2 0 30 0 14 10 1 0 1
1 100 0 0 1 100 0 1 0   1 100 1 100 1 100 0 1 0  2 100 1 100 6 0 0 1 0   5 0 1 100 8 0 0 1 0
15 0 3 100 6 0 0 1 0    40 0 2 100 70 0 0 1 0    12 8 60 0 0 0 0 1 0     14 0 9 0 0 0 0 1 0
20 0 50 0 12 0 1 1 0    8 0 70 0 5 0 1 1 0       4 100 60 0 4 100 1 1 0  55 0 60 0 48 0 1 1 0
35 0 8 0 20 0 1 1 0     3 0 12 0 4 0 0 1 0       18 0 80 0 40 0 1 1 0    2 0 2 0 1 0 1 1 0
70 0 5 30 65 0 0 0 1    48 2 70 0 40 0 0 0 1     33 0 52 0 61 0 0 0 1    26 0 30 0 8 50 0 0 1
8 0 3 100 70 0 0 0 1    6 0 40 0 55 0 0 0 1      15 10 44 0 38 0 0 0 1   95 0 0 0 0 0 0 0 1
3 100 2 100 4 100 0 0 0 5 90 3 100 8 0 0 0 0     9 80 60 0 6 90 0 0 0    14 70 12 75 20 60 0 0 0
12 0 3 100 50 0 -1 0 0  40 0 60 0 15 0 -1 0 0    18 0 70 0 0 0 -1 0 0     65 5 5 100 4 0 -1 0 0
4 100 50 0 0 0 0 0 0    22 85 18 90 15 80 0 0 0  7 60 5 100 4 100 0 0 0  2 100 0 0 3 100 0 0 0
5 0 6 100 8 0 0 0 1     8 0 5 0 8 0 0 0 1        8 0 8 0 7 0 0 0 1       15 0 6 0 15 0 0 0 1
16 0 15 0 14 0 0 0 1    25 0 25 0 24 0 0 0 1     40 0 5 0 41 0 0 0 1     41 0 40 0 39 0 0 0 1
60 0 61 0 6 0 0 0 1     62 5 6 0 60 0 0 0 1      90 0 88 0 91 0 0 0 1    150 3 140 0 160 0 0 0 1
1 0 90 0 88 0 0 0 1     3 0 25 0 40 0 0 0 1      12 0 90 0 5 0 0 0 1     20 25 40 0 40 0 0 0 1
11 0 0 0 12 0 0 0 1     30 30 8 0 25 0 0 0 1     240 1 9 0 4 100 0 0 1   2 0 4 100 15 0 0 0 1
1 100 0 0 1 100 0 0 0   6 100 5 0 8 0 0 0 0      12 90 40 0 41 0 0 0 0   30 80 25 0 24 0 0 0 0
3 70 15 0 16 0 0 0 0    60 75 62 0 5 0 0 0 0     8 100 88 0 0 0 0 0 0     45 95 2 100 90 0 0 0 0
"""

SKIPPED = frozenset("head script style noscript template svg math iframe object canvas audio video select button textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot"
    " th thead tr ul".split()
)
#: Elements beside the text, and words that name such parts in class, id or role.
ASIDE = frozenset("nav aside footer menu dialog search".split())
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|adsense|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent"
    r"|disqus|footer|gdpr|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|modal|promo|promotion|related|replies"
    r"|search|share|sharing|sidebar|signup|site-header|page-header|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
MAIN = re.compile(r"(?:^|[\s_-])(?:article|articlebody|post-?body|post-?content|entry-?content|main)(?:$|[\s_-])", re.I)


#: A comment, a tag or another declaration.  A tag's attributes may hold ">"
#: between quotes; where quotes are not closed, the tag ends at the next ">".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)|<[!?/][^>]*+>""", re.S
)
#: A tag that the page breaks off in.
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
ATTRIBUTE = re.compile(r"""(?:^|[\s/"'])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/>"'])""", re.I)
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "xmp")}


class Element(NamedTuple):
    tag: str
    skipped: bool = False
    article: bool = False
    aside: bool = False
    link: bool = False
    form: int = 0


def entered(above: Element, tag: str, attributes: str) -> Element:
    """What holds inside of an element that starts within ``above``."""
    named, hidden = "", tag in SKIPPED
    if len(attributes) > 1:
        for key, *values in ATTRIBUTE.findall(attributes):
            value = "".join(values)
            if "hidden" not in key.lower():
                named += f" {value}"
            elif value.lower() != "false":
                hidden = True
    starts = not above.article and (tag in ("article", "main") or bool(named and MAIN.search(named)))
    # A header is beside the text unless it heads the article itself.
    beside = tag in ASIDE or tag == "header" and not above.article or bool(named and tag != "body" and BESIDE.search(named))
    aside = not starts and (above.aside or beside)
    return Element(tag, above.skipped or hidden, above.article or starts, aside, above.link or tag == "a", 0 if starts else above.form)


class BlockReader:
    """Collects a page's text blocks with what surrounds each of them."""

    def __init__(self):
        self.open = [Element("")]
        self.blocks: list[tuple[str, int, int, bool, bool, int]] = []
        self.forms = 0
        self.parts: list[str] = []
        self.links = 0
        self.place = self.open[0]

    def feed(self, html: str) -> None:
        at = 0
        while found := MARKUP.search(html, at):
            self.text(html[at : found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in BREAKS:
                self.end_block()
            if closing:
                self.leave(tag)
            elif tag == "br":
                self.parts.append(" ")
            elif tag in RAW:
                end = RAW[tag].search(html, at)
                at = end.start() if end else len(html)
                at = html.find(">", at) + 1 or len(html)
            elif tag not in VOID:
                if tag in BREAKS:
                    self.leave("p")  # a paragraph ends where the next block begins
                self.open.append(entered(self.open[-1], tag, attributes))
                if tag == "form":
                    self.forms += 1
                    self.open[-1] = self.open[-1]._replace(form=self.forms)
        self.text(UNFINISHED.sub("", html[at:]))
        self.end_block()

    def leave(self, tag: str) -> None:
        """Closes the innermost ``tag`` and all in it.  An inline element or a
        paragraph isn't looked for beyond the block that it would stand in."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in BREAKS and (tag == "p" or tag not in BREAKS):
                return

    def text(self, data: str) -> None:
        here = self.open[-1]
        if not data or here.skipped:
            return
        if "&" in data:
            data = unescape(data)
        if not data.isspace():
            if not any(map(str.strip, self.parts)):
                self.place = here
            if here.link:
                self.links += len(data.split())
        self.parts.append(data)

    def end_block(self) -> None:
        if self.parts and (found := "".join(self.parts).split()):
            self.blocks.append((" ".join(found), len(found), self.links, self.place.article, self.place.aside, self.place.form))
        self.parts, self.links = [], 0


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """A page's text blocks in order, and a row of FEATURES for each."""
    reader = BlockReader()
    reader.feed(html)
    if not reader.blocks:
        return [], np.zeros((0, len(FEATURES)))
    texts, *numbers = zip(*reader.blocks, strict=True)
    words, links, article, aside, form = np.array(numbers, float)
    # A form is beside the text, unless it is wrapped around the page.
    inside = np.bincount(form.astype(int), words * (1 - aside))
    aside = np.maximum(aside, (form > 0) & (2 * inside[form.astype(int)] < inside.sum()))
    x = np.zeros((len(texts), len(FEATURES)))
    x[:, 0], x[:, 1], x[:, 6], x[:, 7] = words, np.minimum(100, 100 * links / words), article, aside
    x[1:, 2:4], x[:-1, 4:6] = x[:-1, 0:2], x[1:, 0:2]
    if article.any():
        x[:, 6] = 2 * article - 1
    return texts, x


def grow(x: np.ndarray, y: np.ndarray, depth: int = 8) -> tuple | float:
    """A decision tree by Gini impurity: (feature, threshold, tree for values
    up to the threshold, tree for the others), or the share of 1 in a leaf."""
    share = float(y.mean())
    best = (share * (1 - share) * len(y), None, None)
    for f in range(x.shape[1]) if depth else ():
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, f] <= cut
            spread = sum(y[s].mean() * (1 - y[s].mean()) * s.sum() for s in (left, ~left))
            if spread < best[0] - 1e-9:
                best = (spread, f, cut)
    _, f, cut = best
    if f is None:
        return share
    left = x[:, f] <= cut
    return f, cut, grow(x[left], y[left], depth - 1), grow(x[~left], y[~left], depth - 1)


def classify(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """The share of main text in the leaf that each row of ``x`` falls in."""
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    f, cut, low, high = tree
    return np.where(x[:, f] <= cut, classify(low, x), classify(high, x))


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    table = np.array(BLOCKS.split(), float).reshape(-1, len(FEATURES) + 1)
    return table[:, :-1], table[:, -1]


def main_text(html: str | None, tree: tuple | float) -> str:
    """The blocks that ``tree`` takes for main text, an empty line between."""
    texts, x = page_blocks(html or "")
    return "\n\n".join(t for t, share in zip(texts, classify(tree, x), strict=True) if share > 0.5)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    A null or empty page, and one without main text, has an empty text.
    """
    tree = grow(*labelled_blocks())
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [main_text(h.as_py(), tree) for h in part.column("html")]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
