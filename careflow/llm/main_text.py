"""Main text of web pages by composite text density.

For every element, its characters per tag, adjusted for the share of link text, tell prose from menus.
The element whose children's densities have the largest sum holds the main text, and all of the article around it
belongs to it. The lowest density on the path from it up to the body is the threshold at which elements elsewhere belong
to it too, each with all that it holds.
(Sun, Song, Liao: "DOM Based Content Extraction via Text Density".) Elements that name themselves as something
else (navigation, adverts, comments and the like) are left out first, unless the article or most of the
text is in them: layouts have names such as "content-sidebar-wrap", and some pages are one form.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK = set("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
ARTICLES = {"article", "main"}
# Never part of the text; names in the second list only outside an article, which may have a header of its own.
DROPPED = set("aside button dialog footer head iframe nav noscript object script select style svg template textarea".split())
DROPPED_OUTSIDE = {"header"}
# Words in class, id or role that say the same.
NOISE = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav navbar
navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget""".split())
NOISE_OUTSIDE = set("header masthead".split())
# Of those, names of what may hold articles of its own beside the page's.
OTHERS = set("""ad ads advert advertisement adverts comment comments disqus promo related sponsored""".split())
# Elements in an article whose names are read word by word; in others a name counts only as a whole.
CONTAINERS = set("div dl fieldset figure form header ol section table ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An opening tag closes an open element of these, up to the nearest of those that bound the search.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row; a null page counts as empty and gives an empty text.

    Blocks come in page order, one to a line; white space in a block is one space.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(h.as_py() or "") for h in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


class _Page(HTMLParser):
    """Elements in page order with parent, end and counts, and the pieces of text with their element and block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.noise, self.last = ["body"], [-1], [False], [0]
        self.holder = [0]  # the nearest block around: phrases stay or go with their paragraph
        self.named: dict[int, tuple[bool, int]] = {}  # noise by name, or a form: whether in OTHERS, and the pieces before
        self.open, self.articles, self.block = [0], 0, 0
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[tuple[int, int, str]] = []

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCK:
            self.block += 1
            self._close({"p"}, {"table", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        node, above = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parent.append(above)
        self.last.append(node)
        self.holder.append(node if tag in BLOCK else self.holder[above])
        self.noise.append(self.noise[above] or tag in DROPPED or tag in DROPPED_OUTSIDE and not self.articles or any(map(_hides, attrs)))
        names = self._noise_names(tag, attrs)
        if not self.noise[node] and (names or tag == "form"):
            self.named[node] = bool(names & OTHERS), len(self.pieces)
        if tag == "br":
            self.pieces.append((above, self.block, " "))
        if tag not in VOID:
            self.open.append(node)
            self.open_tags[tag] += 1
            self.articles += tag in ARTICLES

    def _noise_names(self, tag, attrs) -> set[str]:
        apart = r"[\s_-]+" if tag in CONTAINERS or not self.articles else r"\s+"  # "share-price" is a fine name for a paragraph
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(apart, v.lower())}
        return (names & NOISE if tag not in ARTICLES else set()) | (names & NOISE_OUTSIDE if not self.articles else set())

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self.block += 1
        self._close({tag}, {"article", "main", "table"} if tag == "p" else set())

    def _close(self, tags, bounds):
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name in tags:
                for node in self.open[depth:]:
                    self.last[node] = len(self.tags) - 1
                    self.open_tags[self.tags[node]] -= 1
                    self.articles -= self.tags[node] in ARTICLES
                del self.open[depth:]
                return
            if name in bounds:
                return

    def handle_data(self, data):
        if not self.noise[self.open[-1]]:
            self.pieces.append((self.open[-1], self.block, data))


def _hides(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or name == "style" and "display:none" in re.sub(r"\s", "", value or "").lower()


def main_text(html: str) -> str:
    """The main text of one page, empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    n = len(page.tags)
    for node in page.open:
        page.last[node] = n - 1
    if page.named:
        _drop_named(page)
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = page.tags[i] == "a" or in_link[page.parent[i]]
    for node, _, text in page.pieces:
        if page.noise[node]:
            continue
        size = len("".join(text.split()))
        chars[node] += size
        link_chars[node] += size if in_link[node] else 0
    for i in range(n - 1, 0, -1):
        above = page.parent[i]
        if not page.noise[i]:
            chars[above] += chars[i]
            link_chars[above] += link_chars[i]
            tags[above] += tags[i] + (page.tags[i] in BLOCK or page.tags[i] == "a")  # phrases are part of their block
            links[above] += links[i] + (page.tags[i] == "a")
    if not chars[0]:
        return ""
    density = [_density(*x, link_chars[0] / chars[0]) for x in zip(chars, link_chars, tags, links)]
    total = [0.0] * n
    for i in range(1, n):
        if page.tags[i] in BLOCK:
            total[page.holder[page.parent[i]]] += density[i]
    best = max(range(n), key=lambda i: (total[i], -i)) if any(total) else 0
    threshold, node = density[best], best
    while node >= 0:
        threshold, node = min(threshold, density[node]), page.parent[node]
    top = _article(page, best)
    menus = page.tags[top] not in ARTICLES  # what stands beside the densest element may be a menu
    kept = [False] * n
    for i in range(n):
        if i == top:
            kept[i] = True
        elif page.last[i] < top or i > page.last[top]:
            kept[i] = kept[page.parent[i]] or page.tags[i] in BLOCK and density[i] >= threshold
        elif i > top:
            beside = menus and (page.last[i] < best or i > page.last[best]) and page.tags[i] in BLOCK - HEADINGS
            kept[i] = kept[page.parent[i]] and not (beside and 2 * link_chars[i] > chars[i])
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        holder = page.holder[node]
        if not page.noise[node] and (kept[holder] or holder < top <= page.last[holder]):
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def _drop_named(page: _Page) -> None:
    """Mark elements that are noise by name, and forms, unless they hold the page's article or most of its text."""
    n = len(page.tags)
    prose, in_link, in_named = [0] * (n + 1), [False] * n, [False] * n
    for i in range(1, n):
        in_link[i] = page.tags[i] == "a" or in_link[page.parent[i]]
        in_named[i] = i in page.named or in_named[page.parent[i]]
    for node, _, text in page.pieces:
        prose[node + 1] += 0 if in_link[node] else len("".join(text.split()))
    prose = list(accumulate(prose))
    size = lambda i: prose[page.last[i] + 1] - prose[i]
    articles = [i for i in range(1, n) if page.tags[i] in ARTICLES and not page.noise[i] and size(i)]
    mains = [i for i in articles if page.tags[i] == "main"]
    holds = lambda i, nodes: (at := bisect_right(nodes, i)) < len(nodes) and nodes[at] <= page.last[i]
    free = [i for i in articles if not in_named[i]]
    first_end = min((page.last[i] for i in free), default=n)
    most = lambda i: 2 * size(i) > prose[-1] and first_end >= i and not (free and free[-1] > page.last[i])  # and no article is elsewhere
    seen, begun = 0, False  # comments can outweigh an article, but stand after text that is not a title
    for i in range(1, n):
        if page.noise[page.parent[i]]:
            page.noise[i] = True
        elif i in page.named and not page.noise[i]:
            others, before = page.named[i]
            while others and not begun and seen < before:
                node, _, text = page.pieces[seen]
                begun = not (page.noise[node] or in_link[node] or page.tags[page.holder[node]] in HEADINGS or text.isspace())
                seen += 1
            page.noise[i] = not (holds(i, articles) or most(i)) or others and begun and not holds(i, mains)


def _article(page: _Page, best: int) -> int:
    """The outermost article or main around the densest element; without one, the element that it shares with its title."""
    around, node = [], best
    while node >= 0:
        around += [node] * (page.tags[node] in ARTICLES)
        node = page.parent[node]
    if around:
        return around[-1]
    titles = [(page.tags[i], -i) for i in range(1, page.last[best] + 1) if page.tags[i] in HEADINGS and not page.noise[i]]
    node = min(best, -min(titles)[1]) if titles else best
    while page.last[node] < best:
        node = page.parent[node]
    return node


def _density(chars: int, link_chars: int, tags: int, links: int, page_share: float) -> float:
    """Characters per tag, lower the more of them are links, compared with the whole page."""
    if not chars:
        return 0.0
    per_tag = chars / max(tags, 1)
    base = log(chars / max(chars - link_chars, 1) * link_chars + page_share * chars + e)
    return per_tag * log(max(chars / max(link_chars, 1) * max(tags, 1) / max(links, 1), 1)) / max(log(base), 0.1) if base > 1 else per_tag
