"""Main text of web pages by wrapper induction.

A few pages of each host are aligned by simple tree matching. Nodes whose text is the same on all
of them belong to the host's template; the slots whose text varies hold content, unless their tags,
classes or links say that they are menus, adverts and the like. The paths of the content slots are
the host's wrapper, which then reads every page of the host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.html_tree import INLINE, RAW, Node, parse
from formweave.llm.tables import read

#: Elements that are never part of an article.
ASIDE_TAGS = RAW | frozenset("head nav footer aside form menu dialog button select noscript template svg canvas object".split())
#: Words in a class, id or role that mark something beside the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer contentinfo complementary search cookie cookies consent gdpr notice notices popup "
    "modal overlay newsletter subscribe share sharing social related recommended comment comments respond disqus "
    "pagination pager toolbar hidden".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements beside the article that some pages put around everything.
WRAPPING_TAGS = frozenset(["form"])
#: Tasks over which the pages of one host are spread.
DEALS = 32
#: Child lists with more pairs than this are matched by order within each kind.
MOST_PAIRS = 10_000


#: Beginnings of class names that tell what stands in an element or beside it, not what it is.
ABOUT = frozenset("has with no without is show hide".split())


def beside(node: Node, in_article: bool) -> bool:
    """Whether a node is something other than the article's text.

    What holds the page's main heading or its main element isn't, whatever its class.
    """
    if node.tag in ("html", "body"):
        return False
    if node.tag in ASIDE_TAGS - WRAPPING_TAGS:
        return True
    if node.tag in WRAPPING_TAGS or any(ASIDE_NAMES.intersection(n) and n[0] not in ABOUT for n in node.names):
        return not node.holds_heading
    return not in_article and (node.tag == "header" or ("header",) in node.names)


def text_of(node: Node, in_article: bool = True) -> str:
    """The text below a node without what is beside the article; blocks are joined by one space."""
    parts: list[str] = []

    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            parts.append(child)
        elif not beside(child, in_article):
            if child.tag in INLINE:
                stack += reversed(child.children)
            else:
                parts.append(" ")
                stack.append(" ")
                stack += reversed(child.children)
    return " ".join("".join(parts).split())


class Slot:
    """A node of a host's template: how many pages have it, and which texts and how much text they have there."""

    __slots__ = ("symbol", "tag", "pages", "texts", "size", "children")

    def __init__(self, symbol: str, tag: str, text: str, children: list[Slot]):
        self.symbol, self.tag, self.children = symbol, tag, children
        self.pages, self.texts, self.size = 1, {hash(text)}, len(text)


def skeleton(node: Node, in_article: bool = False) -> Slot:
    """The blocks of a page below ``node``; neighbours of one kind, such as paragraphs, form one slot."""
    in_article = in_article or node.tag in ARTICLE_TAGS
    groups: list[list[Node]] = []
    for child in node.children:
        if isinstance(child, Node) and child.tag not in INLINE and not beside(child, in_article):
            if groups and groups[-1][0].symbol == child.symbol:
                groups[-1].append(child)
            else:
                groups.append([child])
    children = []
    for group in groups:
        if len(group) == 1:
            children.append(skeleton(group[0], in_article))
        else:
            children.append(Slot(group[0].symbol, group[0].tag, " ".join(filter(None, (text_of(n, in_article) for n in group))), []))
    return Slot(node.symbol, node.tag, text_of(node, in_article), children)


def align(a: list[Slot], b: list[Slot]) -> tuple[int, list[tuple[Slot, Slot]]]:
    """Simple tree matching of two child lists: the most nodes that match in order, and the matching children.

    In very long lists, the ``i``-th child of a kind matches the ``i``-th of that kind.
    """
    if len(a) * len(b) > MOST_PAIRS:
        waiting: dict[str, list[Slot]] = {}
        for slot in reversed(b):
            waiting.setdefault(slot.symbol, []).append(slot)
        pairs = [(slot, waiting[slot.symbol].pop()) for slot in a if waiting.get(slot.symbol)]
        return sum(1 + align(x.children, y.children)[0] for x, y in pairs), pairs
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    weights = [[1 + align(x.children, y.children)[0] if x.symbol == y.symbol else 0 for y in b] for x in a]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weights[i][j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a[i], b[j]))
    return best[len(a)][len(b)], pairs


def merge(template: Slot, page: Slot) -> None:
    """Add a page to a template."""
    template.pages += page.pages
    template.texts |= page.texts
    template.size += page.size
    _, pairs = align(template.children, page.children)
    for old, new in pairs:
        merge(old, new)
    matched = {id(new) for _, new in pairs}
    template.children += [c for c in page.children if id(c) not in matched]


def content_paths(template: Slot) -> list[str]:
    """Paths of the slots that hold the article: all whose text varies, or those marked as an article.

    The marks count if their slots have most of the text, else they are teasers of other articles.
    """
    # Too few pages, or copies of one page, cannot tell the template from the content.
    untold = template.pages < 3 or len(template.texts) == 1
    articles: dict[str, int] = {}

    def walk(slot: Slot, path: str) -> None:
        for child in slot.children:
            below = f"{path}>{child.symbol}"
            if child.tag in ARTICLE_TAGS and child.size:
                articles[below] = articles.get(below, 0) + child.size
            else:
                walk(child, below)

    walk(template, "")
    if 2 * sum(articles.values()) >= template.size > 0:
        return sorted(articles)
    found: set[str] = set()
    path, slot = "", template
    while True:
        # Text between the children, but for the spaces that join them.
        direct = slot.size - sum(c.size for c in slot.children) - slot.pages * len(slot.children)
        if path and direct > 0.2 * slot.size:
            return sorted(found | {path})
        live = [c for c in slot.children if c.size and (untold or c.pages < 3 or len(c.texts) > 1)]
        live = [c for c in live if c.tag not in ARTICLE_TAGS]
        inner = max(live, key=lambda c: c.size, default=None)
        if inner is None:
            # Text that stands directly in the element, unless the slots found around it are all there is.
            return sorted(found | {path}) if path or slot.size else sorted(found)
        # What stands beside the largest slot, such as a title and a lead, belongs to the article too.
        found |= {f"{path}>{c.symbol}" for c in live if c.symbol != inner.symbol}
        if inner.size < 0.8 * sum(c.size for c in live) or not inner.children:
            return sorted(found | {f"{path}>{inner.symbol}"})
        path, slot = f"{path}>{inner.symbol}", inner


def induce(pages: list[str]) -> list[str]:
    """The wrapper of a host, from some of its pages."""
    template = None
    for html in pages:
        page = skeleton(parse(html))
        if template is None:
            template = page
        else:
            merge(template, page)
    return content_paths(template) if template else []


def extract(html: str | None, wrapper: list[str] | None) -> str:
    """The main text of a page by its host's wrapper; a page that the wrapper does not fit gets one of its own."""
    if not html:
        return ""
    root = parse(html)
    for paths in (wrapper, None):
        wanted = set(content_paths(skeleton(root)) if paths is None else paths)
        texts, stack = [], [(root, "", False)]
        while stack and wanted:
            node, path, in_article = stack.pop()
            in_article = in_article or node.tag in ARTICLE_TAGS
            if path in wanted:
                texts.append(text_of(node, in_article))
                continue
            below = [c for c in node.children if isinstance(c, Node) and not beside(c, in_article)]
            stack += [(c, f"{path}>{c.symbol}", in_article) for c in reversed(below)]
        if text := " ".join(filter(None, texts)):
            return text
    return ""


def main_texts(
    pages: DataFrame, pages_per_host: int = 6, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract the main text of every page: ``page_id, url, text, n_chars``.

    A host's wrapper is induced from ``pages_per_host`` of its pages, chosen by a hash; the whole of
    every page is read. A null or empty page has an empty text. Pages without a host share a wrapper.
    Repeated rows each give a row; other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1)).alias("host"),
    )
    drawn = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("html"), "page_id"))
    sample = rows.filter("html != ''").withColumn("drawn", drawn).filter(F.col("drawn") <= pages_per_host)
    wrappers = sample.select("host", "html").groupBy("host").applyInPandas(_induce, "host string, wrapper array<string>")
    # A host may have a great share of all pages, so its pages are dealt to several tasks, each with the wrapper.
    rows = rows.withColumn("deal", F.pmod(F.xxhash64("page_id"), F.lit(DEALS)))
    wrappers = wrappers.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))))
    return (
        rows.join(wrappers, ["host", "deal"], "left")
        .select("page_id", "url", "html", "wrapper")
        .mapInArrow(_extract, rows.select("page_id", "url").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema)
    )


def _induce(pages: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": pages["host"].iloc[:1], "wrapper": [induce(sorted(pages["html"]))]})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            batch = whole.slice(at, 200)
            texts = [extract(h, w) for h, w in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read(spark, folder, "pages"))
