"""The main text of web pages.

Every page is compared with the page of the nearest URL on its host: lines are
aligned by their longest common subsequence, and those that both pages have are the
site's, not the page's. Markup then corrects this. What stands in menus, footers,
sidebars, forms, adverts, notices and comment sections is boilerplate even if no
other page has it. An article that a page marks and that has a line of its own is
kept whole, since two articles can share a sentence; one that the other page has
too, such as a teaser, is the site's.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from huddle.llm.columns import text_function
from huddle.llm.ordered import ABOVE, BELOW, in_order

DIFFERENT = 0.05  # share of the characters in which two pages must differ to be no copies

BOILERPLATE_TAGS = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo menu nav navbar navigation breadcrumb breadcrumbs sidebar footer header "
    "cookie cookies consent notice notices alert popup modal newsletter subscribe share social related comment comments disqus replies".split())
# Words that make a longer name of these in an article: "ad-slot" is an advert, "notice-period" is a topic.
PART_NAMES = frozenset(
    "area articles bar block bottom box button buttons container count feed form group icon icons inner item items left link links list main "
    "outer page panel post posts right row section side signup site slot stories thread top unit widget wrap wrapper".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu menubar".split())
MAIN_TAGS = frozenset(["article", "main"])
TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())  # their ids are often made from titles
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
#: Elements that a new one of a kind ends, as pages may leave out their end tags, up to the nearest element that holds them.
ENDED_BY = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **{tag: ({"thead", "tbody", "tfoot", "caption", "tr", "td", "th"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
    **{tag: ({"p"}, set()) for tag in BLOCK_TAGS - TABLE_TAGS - {"li", "dt", "dd", "html", "body"} | {"table"}},
}
SCOPE = frozenset("table td th caption button object template".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class _Blocks(HTMLParser):
    """Collects a page's blocks of text outside boilerplate, each with the number of the marked article it lies in, or 0."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, in boilerplate, in an article
        self.parts: list[str] = []
        self.blocks: list[tuple[str, int]] = []
        self.hidden = self.main = False
        self.articles = 0

    def flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((text, self.articles if self.main else 0))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        if tag in VOID_TAGS:
            self.parts.append(" " if tag == "br" and not self.hidden else "")
            return
        if tag in ENDED_BY:
            ended, holders = ENDED_BY[tag]
            if (depth := self.find(ended, holders or SCOPE, outermost=True)) is not None:
                self.close_to(depth)
        given = {k: v or "" for k, v in attrs}
        named = f"{given.get('class', '')} {'' if self.main and tag in TITLED_TAGS else given.get('id', '')}"
        names = [set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower())) for name in named.split()]
        hidden = tag in BOILERPLATE_TAGS or "hidden" in given or given.get("role", "").lower() in BOILERPLATE_ROLES
        if tag not in ("html", "body", *MAIN_TAGS):
            # In an article "social-history" is a topic, so there every part of the name must fit.
            hidden |= any(n & BOILERPLATE_NAMES and (not self.main or n <= BOILERPLATE_NAMES | PART_NAMES) for n in names)
        hidden |= tag == "header" and not self.main
        self.open.append((tag, self.hidden, self.main))
        self.articles += tag in MAIN_TAGS and not self.main
        self.hidden, self.main = self.hidden or hidden, self.main or tag in MAIN_TAGS

    def find(self, tags: Collection[str], holders: Collection[str], outermost: bool = False) -> int | None:
        """Where the innermost (or outermost) open element of some kind stands, within the nearest of ``holders``."""
        found = None
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                found = depth
                if not outermost:
                    break
            elif self.open[depth][0] in holders:
                break
        return found

    def close_to(self, depth: int) -> None:
        self.hidden, self.main = self.open[depth][1:]
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        if (depth := self.find({tag}, {"table"} if tag in TABLE_TAGS else SCOPE)) is not None:
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def article_blocks(html: str | None) -> tuple[list[str], list[int]]:
    """A page's blocks of text in order, white space inside each made one space, and the number of each one's article.

    Where a page marks articles, only their blocks count; otherwise all have the number 0.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = [x for x in parser.blocks if x[1]] or parser.blocks
    return [text for text, _ in blocks], [article for _, article in blocks]


def text_blocks(html: str | None) -> tuple[list[str], bool]:
    """A page's blocks of text, and whether they are those of marked articles."""
    blocks, articles = article_blocks(html)
    return blocks, any(articles)


def unshared_places(lines: list[str], other: list[str]) -> list[int]:
    """Where ``lines`` stand that are left without a longest common subsequence of both lists."""
    places = defaultdict(list)
    for i, line in enumerate(other):
        places[line].append(i)
    ends: list[int] = []  # ends[k]: least place in other at which a common subsequence of k + 1 lines ends
    heads: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, heads[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                heads.append(link)
            else:
                ends[k], heads[k] = j, link
    shared, link = set(), heads[-1] if heads else None
    while link:
        shared.add(link[0])
        link = link[1]
    return [i for i in range(len(lines)) if i not in shared]


def unshared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without a longest common subsequence of both lists."""
    return [lines[i] for i in unshared_places(lines, other)]


def own_places(lines: list[str], neighbours: list[list[str]]) -> list[int]:
    """Where ``lines`` stand that the first of ``neighbours`` that isn't a copy doesn't share; all places if each is one.

    A copy shares at least 95 % of the characters of both pages, so it can't tell the site's lines from the page's.
    """
    length = sum(map(len, lines))
    for other in neighbours:
        own = unshared_places(lines, other)
        if length - sum(len(lines[i]) for i in own) < (1 - DIFFERENT) * max(length, sum(map(len, other))):
            return own
    return list(range(len(lines)))


def page_lines(lines: list[str], articles: list[int], neighbours: list[list[str]]) -> list[str]:
    """The page's own ``lines``; of marked articles (numbers in ``articles``) all lines of those with one of their own.

    If a neighbour has every article of the page, all of them stay.
    """
    own = own_places(lines, neighbours)
    if not any(articles):
        return [lines[i] for i in own]
    kept = {articles[i] for i in own} or set(articles)
    return [x for x, article in zip(lines, articles, strict=True) if article in kept]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars, marked`` of every page (``page_id, url, html``; other columns are ignored).

    text: the main text's blocks, one a line; empty if there is none or the html
    is null. marked: whether the page marks its article. Of the two pages next to
    a page when its host's are sorted by URL, it is compared with that whose URL
    agrees longer, or with the other one if that is a copy of the page. Pages
    that mark no article lose the lines that both have, others the articles that
    both have whole. A page between two copies keeps all its lines. Pages without
    a URL count as one host.
    """

    def parser() -> Callable[[str | None], tuple]:
        return article_blocks

    url = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://|[?#].*$", ""))
    key = F.concat_ws("\u0000", url, F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    parsed = pages.select("page_id", "url", text_function(parser, "blocks array<string>, articles array<int>")(F.col("html")).alias("parsed"))
    dealt = in_order(parsed, key).select("page_id", "url", "parsed", "_key", "_side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = own = None
        for batch in batches:
            out = []
            for row in _rows(batch):
                if own is not None:
                    out.append(main_text(before, own, row))
                    own, before = None, own
                if row["_side"] == BELOW:
                    before = row
                elif row["_side"] != ABOVE:
                    own = row
            yield pa.RecordBatch.from_pylist(out, schema)
        if own is not None:
            yield pa.RecordBatch.from_pylist([main_text(before, own, None)], schema)

    def main_text(before: dict | None, own: dict, after: dict | None) -> dict:
        host = own["_key"].split("\0")[0].split("/")[0]
        near = [x for x in (before, after) if x and x["_key"].split("\0")[0].split("/")[0] == host]
        near.sort(key=lambda x: -len(commonprefix([own["_key"], x["_key"]])))
        blocks, articles = own["parsed"]["blocks"], own["parsed"]["articles"]
        lines = page_lines(blocks, articles, [x["parsed"]["blocks"] for x in near])
        return {"page_id": own["page_id"], "url": own["url"], "text": "\n".join(lines), "marked": any(articles)}

    kind = pages.schema["page_id"].dataType
    schema = pa.schema([("page_id", to_arrow_type(kind)), ("url", pa.string()), ("text", pa.string()), ("marked", pa.bool_())])
    found = dealt.mapInArrow(compare, f"page_id {kind.simpleString()}, url string, text string, marked boolean")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "marked")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(0, batch.num_rows, 64):
        yield from batch.slice(i, 64).to_pylist()
