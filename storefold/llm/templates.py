"""Main text of web pages by deducing each host's page template.

Pages of one host are filled-in copies of a template. Its tokens (elements, and
texts that never change) show up equally often on every page, so they share one
occurrence vector over the host's pages, while what authors write does not. Tokens
are grouped by that vector. The vector itself is never gathered: each page adds a
hash of itself and the token's count to a sum, and equal sums mean equal vectors.
This keeps a host of any size out of single tasks.

Groups that are large and frequent enough are template. Nested by the elements
they stand in, they give the frame of the page: constant texts are dropped, and the
template element that holds most of the changing text is the place of the article
on hosts that do not mark it. What stays in the remaining slots is the main text,
without menus, footers, adverts, forms, notices and reader comments.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.llm.text import fresh
from storefold.llm.urls import host_of

# Pages a host needs before its constant texts are told from its articles.
MIN_PAGES = 10
# Tokens that must share a vector to be a template group.
MIN_GROUP = 3
# Share of a host's changing text that its article element must hold.
MAIN_SHARE = 0.6

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_SKIPPED = {
    "head", "title", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "form", "button", "select",
    "textarea", "iframe", "svg", "dialog", "object", "canvas",
}
# Names (class, id, role) of page parts that are not the article.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer"
    r"|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])"
)
# Names of parts that hold articles of others.
_READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?=$|[\s_-])")
# Elements that a head may hold; any other ends it.
_IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template"}


class PageParser(HTMLParser):
    """Splits a page into text blocks ``(path, text, in the article element, furniture)``.

    Forms and elements named like furniture may wrap the whole page. Where the
    article stands in such wrappers, or all text does, they are no furniture.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool, bool]] = []
        self.elements: Counter = Counter()
        # Open elements: tag, path, skipped, in the article, possible wrappers around it.
        self._open: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
        self._wrapped: list[tuple[int, ...]] = []
        self._text: list[str] = []
        self._count = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, path, skipped, inside, wrappers = self._open[-1]
            self.blocks.append((path, text, inside, skipped))
            self._wrapped.append(wrappers)
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
        if self._open[-1][0] == "head" and tag not in _IN_HEAD:
            self._open.pop()
        if tag in _VOID:
            return
        if tag in _INLINE:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            if names and _FURNITURE.search(names):
                self._end_block()
            else:
                return  # inline elements neither end a block nor name a place
        if tag in ("p", "li", "dt", "dd", "option") and self._open[-1][0] == tag:
            self._open.pop()
        _, path, skipped, inside, wrappers = self._open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        path = f"{path}>{tag}.{names}" if names else f"{path}>{tag}"
        self.elements[path] += 1
        self._count += 1
        inside = inside or tag in ("article", "main")
        header = tag == "header" and not inside
        named = tag not in ("html", "body") and bool(_FURNITURE.search(names))
        if not inside and (tag == "form" or (named and tag not in _SKIPPED)) and not header and not _READERS.search(names):
            wrappers = (*wrappers, self._count)
        else:
            skipped = skipped or tag in _SKIPPED or header or named
        self._open.append((tag, path, skipped, inside, wrappers))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._end_block()
                del self._open[at:]
                return
        if tag not in _INLINE:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._end_block()
            self._open.pop()
        self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        size: Counter = Counter()
        articles = set()
        for (_, text, inside, skipped), wrappers in zip(self.blocks, self._wrapped):
            if not skipped:
                size[wrappers] += len(text)
                if inside:
                    articles.add(wrappers)
        free = size.pop((), 0)
        lifted: set[int] = set()
        around = [w for w in size if w in articles or not free]
        if around and size[most := max(around, key=lambda w: (w in articles, size[w]))] > free:
            lifted = set(most)
        self.blocks = [(*b[:3], b[3] or not lifted.issuperset(w)) for b, w in zip(self.blocks, self._wrapped)]


def parse_page(html: str) -> PageParser:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> 1


def deduce_templates(pages: DataFrame, host: str, html: str) -> DataFrame:
    """``(host, constant, main)``: hashes of the host's constant texts by template group, the widest group first, and
    the path of its article element or null.

    Hosts with neither are left out.
    """

    def observe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict = defaultdict(lambda: [0, 0, 0, "", 1 << 63, 0])
            for name, body in zip(frame["host"], frame["html"]):
                page = parse_page(body)
                this = _token(body)
                texts = Counter(_token(path, text) for path, text, _, skipped in page.blocks if not skipped)
                for token, n in (texts + Counter({_token(p): n for p, n in page.elements.items()})).items():
                    row = seen[name, token]
                    row[0] += 1
                    row[1] += xxhash.xxh32_intdigest(f"{this} {n}")
                    row[4], row[5] = min(row[4], this), max(row[5], this)
                for path in page.elements:
                    seen[name, _token(path)][3] = path
                for path, text, _, skipped in page.blocks:
                    while path and not skipped:
                        seen[name, _token(path)][2] += len(text)
                        path = path.rpartition(">")[0]
            yield pd.DataFrame([(h, t, *row) for (h, t), row in seen.items()],
                               columns=["host", "token", "pages", "vector", "chars", "path", "least", "most"])

    tokens = (
        pages.select(F.col(host).alias("host"), F.col(html).alias("html")).filter("html is not null")
        .mapInPandas(observe, "host string, token long, pages long, vector long, chars long, path string, least long, most long")
        .groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector"),
                                      F.sum("chars").alias("chars"), F.max("path").alias("path"),
                                      F.min("least").alias("least"), F.max("most").alias("most"))
        # What only copies of one page have is that page's text and no template.
        .filter((F.col("pages") >= MIN_PAGES) & (F.col("least") < F.col("most")))
    )
    # A frequent vector shared by several tokens is a template group; the widest one frames the host's pages.
    groups = tokens.groupBy("host", "pages", "vector").agg(
        F.count(F.lit(1)).alias("size"), F.max("chars").alias("all_chars"),
        F.collect_set(F.when(F.col("path") == "", F.col("token"))).alias("constant"),
        F.collect_list(F.when(F.col("path") != "", F.struct(F.length("path").alias("depth"), "path", "chars"))).alias("places"),
    ).filter(F.col("size") >= MIN_GROUP)
    rank = F.struct("pages", "size", "vector")
    frame = groups.groupBy("host").agg(
        F.max_by(F.struct("places", "all_chars"), rank).alias("g"),
        F.sort_array(F.collect_list(F.when(F.size("constant") > 0, F.struct(*(F.col(c) for c in ("pages", "size", "vector")), "constant"))),
                     asc=False)["constant"].alias("constant"))
    places = F.filter("g.places", lambda p: p["chars"] >= MAIN_SHARE * F.col("g.all_chars"))
    return frame.select("host", "constant", F.array_max(places)["path"].alias("main")).filter(
        "size(constant) > 0 or main is not null")


def main_text(html: str, constant: list[frozenset], main: str | None) -> str:
    """The page's article: slots of the article element, else of the host's main place, else of the whole page."""
    blocks = [b for b in parse_page(html).blocks if not b[3]]
    inside = [b for b in blocks if b[2]]
    if not inside and main:
        inside = [b for b in blocks if b[0] == main or b[0].startswith(f"{main}>")]
    blocks = inside or blocks
    slots = [(_token(b[0], b[1]), b[1]) for b in blocks]
    for group in constant:
        # A group nests in the slots of the wider ones; one that fills them all is the text itself.
        slots = [s for s in slots if s[0] not in group] or slots
    return "\n".join(text for _, text in slots)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """All rows of ``pages`` with ``text``, the main text, and ``n_chars``; columns of those names are replaced.

    Null and empty pages give an empty text. Pages with a null or broken URL are
    treated as one host. White space inside a block becomes one blank, and blocks are
    joined by line feeds in page order; nothing else is dropped or cut.
    """
    host, name, constant, main = fresh(pages.columns, "_host", "_name", "_constant", "_main")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars")]
    hosted = pages.withColumn(host, host_of(F.col(url)))
    templates = deduce_templates(hosted, host, html).select(
        F.col("host").alias(name), F.col("constant").alias(constant), F.col("main").alias(main))

    @F.pandas_udf("string")
    def run(bodies: pd.Series, constants: pd.Series, mains: pd.Series) -> pd.Series:
        return pd.Series([
            main_text(b, [] if c is None else [frozenset(g) for g in c], m) if b else "" for b, c, m in zip(bodies, constants, mains)
        ], dtype="object")

    return (
        hosted.join(templates, F.col(host) == F.col(name), "left")
        .select(*kept, run(F.col(html), F.col(constant), F.col(main)).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
