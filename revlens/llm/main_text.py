"""The main text of web pages, without markup and page furniture.

1. A page's markup is read into blocks of text. Elements that hold no running text by their
   name, role or class (menus, footers, forms, adverts, comments and so on) are left
   out. If a page marks its article, only blocks inside it count.
2. Furniture without such marks is found by comparison. The pages of a host are read in
   shards: their words are joined to one stream, whose suffixes are sorted to a depth of
   ``LONG`` words. Strings of that length that start suffixes on at least a share of
   ``COMMON`` of the shard's different pages are boilerplate; what they cover is removed and the
   runs between them stay. Copies of a page count as one, so they do not remove each other.

Pages are dealt out by ranges of host and a hash of the page, so a host with a large part of
all pages spreads over many tasks.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, slices

LONG = 8
COMMON = 0.5
LEAST_PAGES = 10  # different pages that must hold a string before it can be boilerplate
SHARD_BYTES = 4 << 20

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE)
# elements whose content is no text of the page
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "object", "svg", "math", "select"}
MAIN = {"article", "main"}
# elements, and words in class, id or role, that mark page furniture
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo",
                   "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share",
                   "sidebar", "social", "sponsored", "subscribe", "widget"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _is_furniture(name: str, attributes: str, inside_main: bool) -> bool:
    if name in FURNITURE or (name == "header" and not inside_main):
        return True
    if name in MAIN or name in ("html", "body") or not attributes:
        return False
    marks = " ".join(a or b or c for a, b, c in MARKS.findall(attributes)).lower()
    return bool(marks) and not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", marks))


def page_blocks(page: str) -> list[str]:
    """Blocks of text of a page in their order, with white space as single spaces."""
    blocks: list[tuple[bool, str]] = []
    parts: list[str] = []
    depth = 0  # of elements that mark the main text
    left_out, nested = "", 0  # the element of furniture that is being read, and how deep it is nested in others of its name
    at, last = 0, len(page)

    def close():
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((depth > 0, text))
        parts.clear()

    def add(text: str):
        if text and not left_out:
            parts.append(html.unescape(text) if "&" in text else text)

    while at < last:
        found = MARKUP.search(page, at)
        if not found:
            break
        add(page[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        closing = bool(found[1])
        if name in RAW and not closing:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else last
            continue
        if left_out:
            if name == left_out:
                nested += -1 if closing else 1
            if nested and not (name in MAIN and left_out not in MAIN):
                continue
            left_out, nested = "", 0  # its end, or an article that starts or ends before it was closed
            if name not in MAIN:
                continue
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
        if name in MAIN:
            depth = max(depth + (-1 if closing else 1), 0)
        if not closing and name not in VOID and _is_furniture(name, found[3], depth > 0):
            if name in INLINE:
                parts.append(" ")
            left_out, nested = name, 1
    add(page[at:])
    close()
    marked = any(main for main, _ in blocks)
    return [text for main, text in blocks if main or not marked]


def common_words(word: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Whether each word of a shard is covered by a string of ``LONG`` words that is on many of its pages.

    ``word`` holds the joined words as numbers, ``page`` the page of each, in ascending order.
    """
    n = len(word)
    covered = np.zeros(n, bool)
    if n < LONG:
        return covered
    # order of suffixes by 1, 2, 4, ... words; a suffix that ends before is alone
    rank = np.unique(word, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size < LONG:
        after = np.full(n, -1, np.int64)
        after[:-size] = rank[size:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        size *= 2
    whole = np.zeros(n, bool)
    whole[:n - LONG + 1] = page[:n - LONG + 1] == page[LONG - 1:]
    place = np.flatnonzero(whole)
    suffixes = place[np.argsort(rank[place], kind="stable")]
    first = np.ones(len(suffixes), bool)  # of a page among equal suffixes
    same = rank[suffixes[1:]] == rank[suffixes[:-1]]
    first[1:] = ~same | (page[suffixes[1:]] != page[suffixes[:-1]])
    pages = np.bincount(rank[suffixes], first, n)
    common = place[pages[rank[place]] >= max(LEAST_PAGES, COMMON * len(np.unique(page)))]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, common, 1)
    np.add.at(change, common + LONG, -1)
    return np.cumsum(change[:-1]) > 0


def without_common(pages: list[list[str]]) -> list[list[str]]:
    """The blocks of a host's pages without the strings that many of its different pages hold."""
    different = {blocks: k for k, blocks in enumerate(dict.fromkeys(map(tuple, pages)))}
    if len(different) < LEAST_PAGES:
        return pages
    number: dict[str, int] = {}
    words = [[text.split(" ") for text in blocks] for blocks in different]
    sizes = [sum(map(len, blocks)) for blocks in words]
    stream = np.fromiter((number.setdefault(w, len(number)) for blocks in words for block in blocks for w in block), np.int64, sum(sizes))
    covered = common_words(stream, np.repeat(np.arange(len(words)), sizes))
    kept, at = [], 0
    for blocks, size in zip(words, sizes, strict=True):
        if covered[at:at + size].any():
            left = []
            for block in blocks:
                own = covered[at:at + len(block)]
                left.append(" ".join(w for w, gone in zip(block, own.tolist(), strict=True) if not gone))
                at += len(block)
            kept.append([text for text in left if text])
        else:
            kept.append([" ".join(block) for block in blocks])
            at += size
    return [kept[different[tuple(blocks)]] for blocks in pages]


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each whole page.

    Returns one row per input row: the id, the url and ``text``, the blocks of the main text
    in page order with an empty line between them. Character references are decoded and
    white space inside a block becomes one space. A null or empty page, or one without running
    text, has an empty text. Pages without a url form one host. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    order = ["host", F.xxhash64("id", "url")]

    dealt = rows.withColumn("host", host).repartitionByRange(*order).sortWithinPartitions(*order)

    def compare():
        held: list[tuple] = []
        size = [0]

        def solve():
            ids, urls, _, blocks = zip(*held, strict=True)
            held.clear()
            size[0] = 0
            return {"id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string()), "text": ["\n\n".join(left) for left in without_common(list(blocks))]}

        def step(batch):
            for part in slices(batch, "html"):
                for page, url, host_, text in zip(*(part.column(c).to_pylist() for c in ("id", "url", "host", "html")), strict=True):
                    if held and (held[-1][2] != host_ or size[0] >= SHARD_BYTES):
                        yield solve()
                    held.append((page, url, host_, page_blocks(text)))
                    size[0] += sum(map(len, held[-1][3]))

        def rest():
            if held:
                yield solve()

        step.rest = rest
        return step

    return map_arrow(dealt, compare, "id bigint, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
