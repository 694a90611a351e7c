"""The main text of web pages, after removing each site's templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import unique_folder

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
MAIN = frozenset(("article", "main"))
# Elements that never hold the article itself; a header does when it stands inside the article.
APART = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template "
                  "textarea title".split())
# Words in class, id or role that mark menus, notices, adverts and reader comments; they may also describe
# the page around these, so neither they nor a form count on an element that is or holds the article.
MARKS = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promotion "
                  "related replies share sharing sidebar social sponsor sponsored subscribe toolbar".split())
NAME_WORDS = re.compile(r"[a-z]+")
# A start tag of the key closes open elements of the value, as browsers do where the end tag was left out.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
# Parts of an article that recur by nature, such as the headings and ingredients of recipes; alone they prove no template.
RECURRING = frozenset("h1 h2 h3 h4 h5 h6 li dt dd tr td th".split())
BOXES = frozenset("div section".split())
NO_TEXT = (1 << 31) - 1
HOLDERS = frozenset("ul ol dl table tbody thead tfoot select body div section article main td th".split())


class PageParser(HTMLParser):
    """Reads a page into elements and pieces of text.

    ``elements`` holds (parent, tag, apart, marked), neither of the last two taken over from the parent;
    ``pieces`` holds (block, element, text), where a block ends at every start or end of an element
    that isn't inline. ``apart`` and ``in_main`` say for each element whether it is cut off from the
    article, and whether it is or lies in an article or main element.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[int, str, bool, bool]] = [(-1, "", False, False)]
        self.pieces: list[tuple[int, int, str]] = []
        self.open, self.block = [0], 0
        self.feed(html)
        self.close()
        self.apart, self.in_main = self._layout()

    def _close(self, tags: tuple[str, ...], barrier: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]][1]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in barrier:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.block += 1
            return
        if tag not in INLINE:
            self.block += 1
            self._close(("p",), HOLDERS)
            if tag in CLOSES:
                self._close(CLOSES[tag], HOLDERS - set(CLOSES[tag]))
        parent = self.open[-1]
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in NAME_WORDS.findall(v.lower())}
        apart = tag in APART or any(k == "hidden" for k, _ in attrs)
        self.open.append(len(self.elements))
        self.elements.append((parent, tag, apart, tag == "form" or (tag != "body" and not MARKS.isdisjoint(names))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._close((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.block, self.open[-1], data))

    def _spread(self, unmarked: set[int]) -> tuple[list[bool], list[bool]]:
        """``apart`` and ``in_main`` of all elements if the marks of some don't count."""
        gone, within = [False], [False]
        for i, (parent, tag, apart, marked) in enumerate(self.elements[1:], 1):
            gone.append(gone[parent] or apart or (marked and i not in unmarked) or (tag == "header" and not within[parent]))
            within.append(within[parent] or (tag in MAIN and not gone[i]))
        return gone, within

    def _layout(self) -> tuple[list[bool], list[bool]]:
        if not any(e[3] for e in self.elements):
            return self._spread(set())
        hidden, _ = self._spread(set(range(len(self.elements))))
        own = [0] * len(hidden)
        for _, element, text in self.pieces:
            if not hidden[element]:
                own[element] += len(text.strip())
        sizes = own.copy()
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[i][0]] += sizes[i]
        # What holds nearly all text of the page holds the article too.
        around = {i for i, size in enumerate(sizes) if size >= 0.9 * sizes[0]}
        apart, in_main = self._spread(around)
        mains = [i for i, e in enumerate(self.elements) if e[1] in MAIN and sizes[i]]
        if mains:
            # The innermost element with most of the text; comments and teasers may be articles as well.
            largest = max(sizes[i] for i in mains)
            article = min((i for i in mains if 2 * sizes[i] >= largest), key=lambda i: (sizes[i], -i))
            has_main = any(m and not a for m, a in zip(in_main, apart))
            kept = sum(n for n, m, a in zip(own, in_main, apart) if not a and (m or not has_main))
            if kept * (1 + has_main) < sizes[article]:
                while article > 0:
                    around.add(article)
                    article = self.elements[article][0]
                return self._spread(around)
        return apart, in_main

    def has_main(self) -> bool:
        """Whether the page marks its article."""
        return any(m and not a for m, a in zip(self.in_main, self.apart))

    def subtree_hashes(self, host: str) -> list[int]:
        """A hash of every element's tags and text on its host, children included, as signed 64-bit numbers.

        They are odd inside the article and even elsewhere, since each needs a proof of its own.
        """
        parts: list[list[str]] = [[host, e[1]] for e in self.elements]
        for _, element, text in self.pieces:
            parts[element].append(" ".join(text.split()))
        hashes = [0] * len(parts)
        for i in range(len(parts) - 1, -1, -1):
            value = xxhash.xxh64_intdigest("\0".join(parts[i]).encode("utf-8", "surrogatepass"))
            hashes[i] = (value - (1 << 64) if value >> 63 else value) & ~1 | self.in_main[i]
            if i:
                parts[self.elements[i][0]].append(str(value))
        return hashes


def least_shingle(text: str) -> int:
    """The smallest hash of three words in a row; texts that share most of their words mostly share it."""
    words = text.encode("utf-8", "surrogatepass").split()
    shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 3 else [b" ".join(words)]
    return min(map(xxhash.xxh32_intdigest, shingles)) >> 1


def template_candidates(html: str | None, host: str, page: PageParser | None) -> dict[int, int]:
    """Hashes of the block subtrees that may be templates, each with a number for the page around it.

    Outside the article that number stands for the whole page. Within it, it comes from the rest of
    the article, so that near copies of one article count as one page. There only boxes of several
    blocks with at most half of the article's text are candidates. Headings, list items and table cells
    never are, unless as part of something larger, and elements that are always left out need no proof.
    """
    if not page:
        return {}
    count = len(page.elements)
    whole = xxhash.xxh32_intdigest(html.encode("utf-8", "surrogatepass")) >> 1
    holders, last, sizes, filled = {0}, list(range(count)), [0] * count, [False] * count
    least, blocks, latest = [NO_TEXT] * count, [0] * count, -1
    for block, element, text in page.pieces:
        if text.strip():
            filled[element] = True
            blocks[element] += block != latest
            latest = block
            if page.in_main[element] and not page.apart[element]:
                sizes[element] += len(text.strip())
                least[element] = min(least[element], least_shingle(text))
    for i in range(count - 1, 0, -1):
        parent = page.elements[i][0]
        last[parent], filled[parent] = max(last[parent], last[i]), filled[parent] or filled[i]
        sizes[parent] += sizes[i]
        blocks[parent] += blocks[i]
        if page.in_main[i] and not page.in_main[parent] or i in holders:
            holders.update((i, parent))
    before = [NO_TEXT, *accumulate(least, min)]
    after = [*accumulate(reversed(least), min)][::-1] + [NO_TEXT]
    found = {}
    for i, value in enumerate(page.subtree_hashes(host)):
        tag = page.elements[i][1]
        if i in holders or not filled[i] or tag in INLINE or tag in APART or tag in RECURRING:
            continue
        if not page.in_main[i]:
            found[value] = whole
        elif not page.apart[i] and tag in BOXES and blocks[i] > 1 and 2 * sizes[i] <= sizes[0]:
            found[value] = min(before[i], after[last[i] + 1])
    return found


def main_text(html: str | None, host: str = "", templates: frozenset[int] = frozenset()) -> str:
    """The page's article, one block per line, without the subtrees whose hashes are ``templates``.

    Where a page marks no article, all text counts that no menu, form, notice or the like holds.
    """
    if not html:
        return ""
    page = PageParser(html)
    gone = [False] * len(page.elements)
    hashes = page.subtree_hashes(host) if templates else []
    for i, (parent, *_) in enumerate(page.elements[1:], 1):
        gone[i] = gone[parent] or page.apart[i] or (bool(templates) and hashes[i] in templates)
    has_main = page.has_main()
    blocks: dict[int, list[str]] = {}
    for block, element, text in page.pieces:
        if not gone[element] and (page.in_main[element] or not has_main):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(pieces).split()) for pieces in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``(page_id, url, text)`` for every page, site templates removed.

    A subtree outside the article is a template if at least ``min_pages`` different pages of the
    host hold it; copies of one page count once. Within the article, only a box of several blocks can be
    one; as many otherwise different articles must hold it, and these must be at least a quarter of the pages that do, so near copies
    of an article prove no template. Counts are summed before the shuffle, so one host
    may have any share of the pages, and each page then gets only its own templates. Null and empty
    pages have empty text; a null URL is a host of its own; repeated rows are kept, extra columns
    are left out.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    # Pages with one hash only share their lists of templates, which name their host, so a short hash will do.
    rows = pages.select("page_id", "url", "html", host.alias("host"), F.hash("page_id", "url", "html").alias("row"))

    @F.pandas_udf("hashes array<long>, around array<int>, has_main boolean")
    def candidates(html: pd.Series, host: pd.Series) -> pd.DataFrame:
        found = []
        for text, name in zip(html, host):
            page = PageParser(text) if text else None
            subtrees = template_candidates(text, name, page)
            found.append((list(subtrees), list(subtrees.values()), page is not None and page.has_main()))
        return pd.DataFrame(found, columns=["hashes", "around", "has_main"])

    subtrees = rows.select("row", candidates("html", "host").alias("found")).checkpoint()
    each = subtrees.select("row", "found.has_main", F.explode(F.arrays_zip("found.hashes", "found.around")).alias("subtree")).select(
        "row", "has_main", F.col("subtree.hashes").alias("hash"), F.col("subtree.around").alias("around"))
    different = each.groupBy("hash", "around").agg(F.count("*").alias("pages"))
    templates = different.groupBy("hash").agg(F.count("*").alias("different"), F.sum("pages").alias("pages")).where(
        (F.col("different") >= min_pages) & ((F.col("hash") % 2 == 0) | (4 * F.col("different") >= F.col("pages")))).select("hash")
    # What surrounds a marked article is left out anyway, so such a page needs only the templates within it.
    needed = each.where("NOT has_main OR hash % 2 <> 0").select("row", "hash")
    # Written tables have a known size: while they are small, Spark sends them to the pages, not the pages to them.
    folder = unique_folder(pages.sparkSession, "page-templates")
    templates.write.parquet(f"{folder}/all")
    found = needed.join(pages.sparkSession.read.schema("hash long").parquet(f"{folder}/all"), "hash")
    found.groupBy("row").agg(F.collect_set("hash").alias("templates")).write.parquet(f"{folder}/own")
    own = pages.sparkSession.read.schema("row int, templates array<long>").parquet(f"{folder}/own")

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(html, host, frozenset(() if own is None else own))
                     for html, host, own in zip(batch["html"], batch["host"], batch["templates"])]
            yield batch[["page_id", "url"]].assign(text=found)

    joined = rows.join(own, "row", "left").select(F.col("page_id").cast("long"), "url", "html", "host", "templates")
    return joined.mapInPandas(texts, "page_id long, url string, text string")
