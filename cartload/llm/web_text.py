"""Main text of web pages by scoring the element tree.

Each paragraph earns points for its length and its commas, discounted by the
share of its text inside links. Its container gets them in full, elements
further up get less. The best container wins; with it come the article it
stands in, and those siblings that also hold running text. Elements that
say what they are (menus, adverts, notices, forms, comments, ...) are left out
before scoring. A class, an id or a form tag does not count if an article or
most of the running text is inside, as layout wrappers carry such names too.
Lists that consist of links are left out unless they stand in the article.

Defined results: null, empty and text-free pages give an empty text. Unclosed,
crossed and unknown tags are accepted. A column that has the name of the new one is
replaced; all others are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.llm.rows import in_small_batches

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset(
    "head script style noscript template iframe object svg math canvas audio video map button select textarea "
    "input label fieldset nav footer aside dialog menu title".split()
)
_BLOCK = frozenset(
    "html body article aside main section header footer nav div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table "
    "caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary form fieldset "
    "center hr dialog menu".split()
)
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption summary caption".split())
# What an element's start ends by itself, up to the nearest element that may hold both.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_P_HOLDERS = {"td", "th", "table", "button", "object", "caption"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLES = frozenset(("article", "main"))
_WHOLE = frozenset(("#", "html", "body"))
_LONG = 1000  # characters that no advert or notice has
# A class or an id names boilerplate if all parts of it do, such as those of cookie-notice; the second set alone does not.
_BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement adsense adbox sponsor sponsored promo promos promotion promotions banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer masthead topbar cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social related recommend recommended recommendations widget "
    "respond pagination pager toolbar skiplink copyright search".split()
)
_COMMENTS = frozenset("comment comments commentlist replies reply disqus".split())
_NEUTRAL = frozenset(
    "area articles bar block bottom box buttons container content elementor entry footer form global group header icons inline inner item "
    "items left links list main mobile outer page panel posts primary right row secondary section site slot stories thread top unit wp "
    "wrap wrapper".split()
)
_JOINED = re.compile(r"(site|page)[_-]?header|(side|top)[_-]bar|skip[_-]link")
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())


class _Page(HTMLParser):
    """The element tree as lists, parents before children, and the text pieces with their block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped = ["#"], [0], [False]
        self.named: dict[int, set[str]] = {}  # node: words in its names that boilerplate has
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self.open, self.block = [0], 0

    def _within(self, tag: str, stops: set[str]) -> int | None:
        """Place of the nearest open element of a kind on the stack, unless a stop comes first."""
        for place in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[place]]
            if name == tag:
                return place
            if name in stops:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self.block += 1
            closes, stops = _CLOSES.get(tag, (set(), set()))
            for name, until in [("p", _P_HOLDERS), *((name, stops) for name in closes)]:
                place = self._within(name, until)
                if place:
                    del self.open[place:]
        elif tag == "br":
            self.handle_data(" ")
        parent = self.open[-1]
        self.parents.append(parent)
        self.tags.append(tag)
        values = dict(attrs)
        self.dropped.append(self.dropped[parent] or self._silent(tag, values))
        if not self.dropped[-1] and (words := self._words(tag, values)):
            self.named[len(self.tags) - 1] = words
        if tag not in _VOID:
            self.open.append(len(self.tags) - 1)

    def _silent(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body") or tag in _ARTICLES:
            return False
        if tag == "header":
            return not any(self.tags[i] in _ARTICLES for i in self.open)
        return (
            tag in _SILENT
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or (attrs.get("role") or "").lower() in _ROLES
            or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        )

    def _words(self, tag: str, attrs: dict[str, str | None]) -> set[str]:
        """What an element's names say it is, if that is boilerplate. Names of inline elements say nothing."""
        if tag in ("html", "body", "header") or tag not in _BLOCK:
            return set()
        words = set()
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split():
            joined = _JOINED.sub(lambda m: "masthead" if "header" in m[0] else re.sub("[_-]", "", m[0]), name)
            parts = {part for part in re.split(r"[_-]+|(?<=[a-z])\d+", joined) if part and not part.isdigit()}
            if parts <= _BOILERPLATE | _COMMENTS | _NEUTRAL:
                words |= parts - _NEUTRAL
        comments = words & _COMMENTS
        if tag in _ARTICLES:
            return {"comments"} if comments - {"reply"} else set()
        if comments:
            words = words - _COMMENTS | {"comments"}
        if tag == "form" or (attrs.get("role") or "").lower() == "form":
            words.add("form")
        return words

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        # An inline element's end never closes the block around it.
        place = self._within(tag, set() if tag in _BLOCK else _BLOCK)
        if tag in _BLOCK:
            self.block += 1
        if place:
            del self.open[place:]

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if not self.dropped[node]:
            self.pieces.append((node, self.block, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)  # in HTML this is a comment
        return end + 1 if end >= 0 else -1


def _left_out(page: _Page) -> tuple[list[bool], list[bool]]:
    """Which elements to leave out for their names, and which stand in blocks that share a name with most of the text."""
    tags, parents, named = page.tags, page.parents, page.named
    n = len(tags)
    if not named:
        return [False] * n, [False] * n
    quiet = [False] * n  # headings and links are no running text
    for i in range(1, n):
        quiet[i] = quiet[parents[i]] or tags[i] == "a" or tags[i] in _HEADINGS

    def inside(nodes: set[int]) -> list[bool]:
        out = [0 in nodes] * n
        for i in range(1, n):
            out[i] = out[parents[i]] or i in nodes
        return out

    def running(out: list[bool]) -> list[int]:
        sums = [0] * n
        for node, _, text in page.pieces:
            if not quiet[node] and not out[node]:
                sums[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            sums[parents[i]] += sums[i]
        return sums

    # Comments can be longer than the article. They only stay if there is nothing else.
    comments = {i for i, words in named.items() if "comments" in words}
    text = running(inside(comments))
    if not text[0]:
        comments, text = set(), running([False] * n)
    articles = {i for i in range(1, n) if tags[i] in _ARTICLES and text[i]}
    last, holds = list(range(n)), [False] * n  # an element's last descendant; whether an article is inside
    for i in range(n - 1, 0, -1):
        last[parents[i]] = max(last[parents[i]], last[i])
        holds[parents[i]] = holds[parents[i]] or holds[i] or i in articles
    in_article = inside(articles)
    # Most of the text means most of the longest article's, unless that is a mere teaser beside a long text.
    scope = max(articles, key=lambda i: (text[i], -i), default=0)
    scope = 0 if text[0] > _LONG and 20 * text[scope] < text[0] else scope
    near = {i for i in named if scope <= i <= last[scope]}
    stay = {i for i in named if holds[i] and not in_article[i]} | {i for i in near if 2 * text[i] > text[scope]}
    common = set()  # words that say nothing here, as most of the text stands in such elements
    for word in set().union(*named.values()):
        own = sorted(i for i in near - comments if word in named[i])
        innermost = [i for i, following in zip(own, [*own[1:], n]) if following > last[i]]
        if len(innermost) > 1 and 2 * sum(text[i] for i in innermost) > text[scope]:
            common.add(word)
    blocks = {i for i in near if named[i] <= common}
    return inside(comments | (set(named) - stay - blocks)), inside(blocks)


def main_text(html: str) -> str:
    """The main text of one page, a line for each block."""
    page = _Page()
    page.feed(html)
    page.close()
    n = len(page.tags)
    tags, parents = page.tags, page.parents
    linked = [False] * n
    for i in range(1, n):
        linked[i] = tags[i] == "a" or linked[parents[i]]

    left_out, shared_name = _left_out(page)
    blocks: dict[int, list] = {}  # block: node, text pieces, characters in links
    for node, number, text in page.pieces:
        if left_out[node]:
            continue
        block = blocks.setdefault(number, [node, [], 0])
        block[1].append(text)
        if linked[node]:
            block[2] += len(text.strip())
    paragraphs = []
    for number, (node, texts, in_links) in sorted(blocks.items()):
        text = " ".join("".join(texts).split())
        if text:
            while tags[node] not in _BLOCK and node:
                node = parents[node]
            paragraphs.append((node, text, min(len(text), in_links)))

    chars, link_chars, lines = [0] * n, [0] * n, [0] * n
    for node, text, in_links in paragraphs:
        chars[node] += len(text)
        link_chars[node] += in_links
        lines[node] += 1
    for i in range(n - 1, 0, -1):
        for sums in (chars, link_chars, lines):
            sums[parents[i]] += sums[i]
    # Lists of nothing but links are menus, outside the article.
    menu = [False] * n
    for i in range(1, n):
        listed = tags[i] in ("ul", "ol", "div", "table") and lines[i] >= 3 and link_chars[i] > 0.9 * chars[i]
        menu[i] = menu[parents[i]] or listed

    scores = [0.0] * n
    for node, text, in_links in paragraphs:
        if menu[node]:
            continue
        points = (1 + text.count(",") + len(text) / 100) * (1 - in_links / len(text))
        node = parents[node] if tags[node] in _PARAGRAPH else node
        share = 1.0
        for level in range(1, 5):
            scores[node] += points * share
            if not node:
                break
            node, share = parents[node], 1 / (2 * level)
    best = max(range(n), key=lambda i: (scores[i], -i))
    chosen = _with_siblings(best, shared_name, tags, parents, scores, chars, link_chars)
    kept = [False] * n
    for i in range(n):
        kept[i] = i in chosen or (i > 0 and kept[parents[i]])
    if any(tags[i] in _WHOLE for i in chosen):
        # The article is the page itself. Its lists are those that follow running text in the same element.
        told = {parents[node] for node, text, in_links in paragraphs if not menu[node] and 2 * in_links < len(text)}
        first = min((node for node, _, _ in paragraphs if not menu[node] and tags[node] not in _HEADINGS), default=n)
        for i in range(1, n):
            if menu[i] and not menu[parents[i]]:
                kept[i] = i > first and tags[i] != "div" and parents[i] in told
            elif menu[i]:
                kept[i] = kept[parents[i]]
    return "\n".join(text for node, text, _ in paragraphs if kept[node])


def _with_siblings(
    best: int, shared_name: list, tags: list, parents: list, scores: list, chars: list, link_chars: list
) -> set[int]:
    """The best container's article and those beside it, or else the container and its siblings, if they hold running text.

    If the container is one of many blocks of a name, the element around them that holds most of the text replaces it.
    """
    node = best
    while node:
        if tags[node] in _ARTICLES:
            own = chars[node] - link_chars[node]
            return {node} | {
                i
                for i in range(1, len(tags))
                if parents[i] == parents[node] and tags[i] in _ARTICLES
                and link_chars[i] < 0.3 * chars[i] and chars[i] - link_chars[i] >= 0.2 * own
            }
        node = parents[node]
    if shared_name[best]:
        while best and (shared_name[best] or 4 * (chars[best] - link_chars[best]) < 3 * (chars[0] - link_chars[0])):
            best = parents[best]
    if tags[best] in _WHOLE:
        return {best}
    return {best} | {
        i
        for i in range(1, len(tags))
        if parents[i] == parents[best]
        and chars[i]
        and link_chars[i] < 0.3 * chars[i]
        and (tags[i] in _PARAGRAPH or scores[i] >= 0.2 * scores[best])
    }


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Every row with the main text of its page in place of the HTML."""
    rest = [f for f in pages.schema if f.name != html and f.name.lower() != text.lower()]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(html)], pa.string())
            kept = batch.select([f.name for f in rest])
            yield pa.RecordBatch.from_arrays([*kept.columns, texts], [*kept.schema.names, text])

    return in_small_batches(pages).mapInArrow(extract, T.StructType([*rest, T.StructField(text, T.StringType())]))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
